"""Cleaning raw platform logs into keyed, date-partitioned tables.

``clean_audit`` and ``clean_lineage`` shape raw rows; ``merge_new_rows`` adds
the rows whose key the target table does not hold yet. Copies of one event
are identical, so inserting only absent keys is a complete upsert, and
merging the same or an overlapping input again adds nothing. A run stopped
part-way is repaired by running it again.

Only the target partitions that the incoming rows touch are read to find
existing keys; the partition values come from the incoming rows, one per
distinct date, so a merge of recent data never scans the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from custodian.operators.governance import request_object

AUDIT_COLUMNS = ("event_id", "event_time", "event_date", "user_email", "action_name",
                 "service_name", "object_accessed", "source_ip_address", "status_code")
LINEAGE_COLUMNS = ("record_id", "event_time", "event_date", "entity_type", "entity_id",
                   "source_table_full_name", "source_table_catalog", "source_table_schema",
                   "source_path", "target_table_full_name", "target_table_catalog",
                   "target_table_schema", "target_path")


def clean_audit(audit: DataFrame) -> DataFrame:
    """Flatten raw audit rows; values are kept byte for byte."""
    return audit.select(
        "event_id", "event_time", "event_date",
        F.col("user_identity.email").alias("user_email"),
        "action_name", "service_name",
        request_object(F.col("request_params")).alias("object_accessed"),
        "source_ip_address",
        F.col("response.status_code").alias("status_code"))


def audit_is_valid(clean: DataFrame) -> Column:
    return (F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
            & F.col("event_date").isNotNull())


def clean_lineage(lineage: DataFrame) -> DataFrame:
    return lineage.select(*LINEAGE_COLUMNS)


def lineage_is_valid(clean: DataFrame) -> Column:
    """A record keyed and dated that names at least one edge end."""
    names_an_end = F.coalesce(F.col("source_table_full_name"), F.col("source_path"),
                              F.col("target_table_full_name"), F.col("target_path")).isNotNull()
    return (F.col("record_id").isNotNull() & F.col("event_date").isNotNull() & names_an_end)


def existing_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_new_rows(spark: SparkSession, incoming: DataFrame, table: str, key: str,
                   partition_col: str) -> None:
    """Append to ``table`` the incoming rows whose ``key`` it lacks, one row per key.

    Rows with one key are copies of each other, so whole rows are made
    distinct: a hash aggregate, which one row per key and column choice is not.
    The table is Parquet partitioned by ``partition_col``; a row's partition
    value must be a function of its key (copies of an event share a date).
    The write is rebalanced on the partition column: adaptive execution
    merges small days into one writer and splits a busy day over several.
    """
    fresh = incoming.distinct()
    current = existing_table(spark, table, incoming.schema)
    if current is not None:
        touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
        existing = current.filter(F.col(partition_col).isin(touched)).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    (fresh.hint("rebalance", partition_col)
     .write.mode("append").partitionBy(partition_col).parquet(table))


def quarantine_rows(spark: SparkSession, rejected: DataFrame, table: str) -> None:
    """Append rejected rows, less those already quarantined (as a multiset)."""
    if rejected.isEmpty():
        return
    earlier = existing_table(spark, table, rejected.schema)
    if earlier is not None:
        rejected = rejected.exceptAll(earlier.select(*rejected.columns))
    rejected.write.mode("append").parquet(table)


def ingest(spark: SparkSession, clean: DataFrame, valid: Column, table: str, quarantine: str,
           key: str, partition_col: str) -> None:
    """Merge valid rows into ``table`` and set the rest aside in ``quarantine``."""
    valid = F.coalesce(valid, F.lit(False))
    merge_new_rows(spark, clean.filter(valid), table, key, partition_col)
    quarantine_rows(spark, clean.filter(~valid), quarantine)


def ingest_audit(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> None:
    clean = clean_audit(raw)
    ingest(spark, clean, audit_is_valid(clean), table, quarantine, "event_id", "event_date")


def ingest_lineage(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> None:
    clean = clean_lineage(raw)
    ingest(spark, clean, lineage_is_valid(clean), table, quarantine, "record_id", "event_date")


def read_ingested(spark: SparkSession, table: str, columns) -> DataFrame:
    """The merged table with columns in their declared order."""
    return spark.read.parquet(table).select(*columns)
