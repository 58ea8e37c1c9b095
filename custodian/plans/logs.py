"""Log ingestion jobs, batch and streaming.

The batch jobs merge a raw log into a clean, date-partitioned table; the
streaming jobs read a log as a file stream and keep a table current. Each
returns the table that it maintains in the folder ``target``. Started again with
the same target, a job goes on where it stopped: batch jobs merge into the
table, streaming jobs find their progress. Without a target, a job works in a
new folder under the shared folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from custodian.functions.columns import literal_rows
from custodian.operators import ingest
from custodian.session import fresh_dir, use_utc
from custodian.sources.store import TableStore
from custodian.sources.tables import read_table
from custodian.streaming import alerts, logs


def audit_ingest_job(spark: SparkSession, base_dir: str,
                     target: str | None = None) -> DataFrame:
    """Merge the raw audit log into a clean audit table, one row per event."""
    use_utc(spark)
    root = target or fresh_dir(spark, "audit-ingest")
    ingest.ingest_audit(spark, read_table(spark, base_dir, "audit_log"),
                        f"{root}/audit", f"{root}/quarantine")
    return ingest.read_ingested(spark, f"{root}/audit", ingest.AUDIT_COLUMNS)


def lineage_ingest_job(spark: SparkSession, base_dir: str,
                       target: str | None = None) -> DataFrame:
    """Merge the raw lineage log into a clean edge table, one row per record."""
    use_utc(spark)
    root = target or fresh_dir(spark, "lineage-ingest")
    ingest.ingest_lineage(spark, read_table(spark, base_dir, "lineage_log"),
                          f"{root}/lineage", f"{root}/quarantine")
    return ingest.read_ingested(spark, f"{root}/lineage", ingest.LINEAGE_COLUMNS)


def audit_stream_ingest_job(spark: SparkSession, base_dir: str,
                            target: str | None = None) -> DataFrame:
    """Stream the audit log into the clean audit table until it is caught up."""
    use_utc(spark)
    root = target or fresh_dir(spark, "audit-stream")
    stream = logs.stream_table(spark, base_dir, "audit_log")
    logs.audit_stream_ingest(spark, stream, f"{root}/audit", f"{root}/quarantine",
                             f"{root}/checkpoint")
    return _result(spark, f"{root}/audit",
                   ingest.clean_audit(read_table(spark, base_dir, "audit_log")),
                   ingest.AUDIT_COLUMNS)


def _result(spark: SparkSession, path: str, shape: DataFrame, columns) -> DataFrame:
    """The table at ``path``, or no rows of ``shape`` when no micro-batch had data."""
    schema = shape.select(*columns).schema
    current = ingest.existing_table(spark, path, schema)
    if current is None:
        return literal_rows(spark, [], schema)
    return current.select(*columns)


def _table(spark: SparkSession, tables: TableStore, name: str, shape: DataFrame) -> DataFrame:
    """The published table, or no rows of ``shape`` when no micro-batch had data."""
    return tables.read(name) if tables.holds(name) else literal_rows(spark, [], shape.schema)


def access_over_time_stream_job(spark: SparkSession, base_dir: str,
                                target: str | None = None) -> DataFrame:
    """Daily distinct catalog audit events per action, kept from the audit log as a stream."""
    use_utc(spark)
    root = target or fresh_dir(spark, "access-stream")
    stream = logs.stream_table(spark, base_dir, "audit_log")
    logs.maintain_access_counts(spark, stream, f"{root}/keys", f"{root}/result",
                                f"{root}/checkpoint")
    shape = logs.access_counts(logs.catalog_event_keys(read_table(spark, base_dir, "audit_log")))
    return _result(spark, f"{root}/result", shape, ["event_day", "action_name", "event_count"])


def consumption_stream_job(spark: SparkSession, base_dir: str,
                           target: str | None = None) -> DataFrame:
    """Daily usage per SKU and product, kept from the billing log as a stream."""
    use_utc(spark)
    root = target or fresh_dir(spark, "usage-stream")
    stream = logs.stream_table(spark, base_dir, "usage_log")
    logs.maintain(spark, logs.consumption_totals(stream), f"{root}/result", f"{root}/checkpoint")
    shape = logs.consumption_totals(read_table(spark, base_dir, "usage_log"))
    return _result(spark, f"{root}/result", shape, shape.columns)


def lineage_edge_stream_job(spark: SparkSession, base_dir: str,
                            target: str | None = None) -> DataFrame:
    """The current lineage graph with first and last sightings, kept from the lineage log as a stream."""
    use_utc(spark)
    root = target or fresh_dir(spark, "edge-stream")
    stream = logs.stream_table(spark, base_dir, "lineage_log")
    tables = TableStore(spark, root)
    logs.maintain_edge_sightings(spark, stream, f"{root}/records", f"{root}/daily", f"{root}/checkpoint", tables=tables)
    shape = logs.edge_graph(logs.edge_sightings(logs.edge_records(read_table(spark, base_dir, "lineage_log"))))
    return _table(spark, tables, "edges", shape)


def access_sessions_stream_job(spark: SparkSession, base_dir: str,
                               target: str | None = None) -> DataFrame:
    """Every user's access sessions, with denials and addresses, kept from the audit log as a stream."""
    use_utc(spark)
    root = target or fresh_dir(spark, "session-stream")
    stream = logs.stream_table(spark, base_dir, "audit_log")
    tables = TableStore(spark, root)
    logs.maintain_activity(spark, stream, f"{root}/events", f"{root}/slots", f"{root}/checkpoint", tables=tables)
    shape = logs.access_sessions(logs.activity(logs.user_events(read_table(spark, base_dir, "audit_log"))))
    return _table(spark, tables, "sessions", shape)


def denial_alerts_stream_job(spark: SparkSession, base_dir: str, target: str | None = None, count: int = 3,
                             span: timedelta = timedelta(hours=24)) -> DataFrame:
    """Alerts on users denied ``count`` times or more within ``span``, kept from the audit log as a stream."""
    use_utc(spark)
    root = target or fresh_dir(spark, "denial-alerts")
    stream = logs.stream_table(spark, base_dir, "audit_log")
    alerts.maintain_denial_alerts(spark, stream, f"{root}/denials", f"{root}/result", f"{root}/checkpoint", count, span)
    shape = alerts.denial_alerts(alerts.denials(read_table(spark, base_dir, "audit_log")))
    return _result(spark, f"{root}/result", shape, ["event_id", "user_email", "event_time", "denials", "first_denial"])
