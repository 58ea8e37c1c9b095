"""Log ingestion: idempotent merges, quarantine, and streams that stop and resume."""

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import row_bag
from custodian.operators import ingest
from custodian.plans import logs as plans_logs
from custodian.sources.store import TableStore
from custodian.sources.tables import read_table


def audit(spark, data_root, sub="odd"):
    return read_table(spark, os.path.join(data_root, sub), "audit_log")


def expected_clean_audit(raw):
    clean = ingest.clean_audit(raw)
    return clean.filter(ingest.audit_is_valid(clean)).dropDuplicates(["event_id"])


def test_audit_merge_is_idempotent_and_handles_overlap(spark, data_root, scratch_dir):
    raw = audit(spark, data_root)
    table, quarantine = f"{scratch_dir}/audit", f"{scratch_dir}/quarantine"
    first_half = raw.filter(F.col("event_date") < "2026-11-15")
    ingest.ingest_audit(spark, first_half, table, quarantine)
    ingest.ingest_audit(spark, raw, table, quarantine)       # overlaps the first run
    ingest.ingest_audit(spark, raw, table, quarantine)       # a rerun adds nothing
    got = ingest.read_ingested(spark, table, ingest.AUDIT_COLUMNS)
    assert got.count() == got.select("event_id").distinct().count()
    assert row_bag(got.collect()) == row_bag(expected_clean_audit(raw).collect())


def test_quarantine_takes_rows_without_key_or_date(spark, scratch_dir):
    schema = ("event_id string, event_time timestamp, event_date date, "
              "user_identity struct<email:string>, action_name string, service_name string, "
              "request_params map<string,string>, source_ip_address string, "
              "response struct<status_code:int>")
    when = datetime(2026, 12, 1, 10, tzinfo=timezone.utc)
    # Made-up audit rows for this test.
    raw = spark.createDataFrame([
        ("e1", None, None, None, "getTable", "unityCatalog", None, None, None),
        (None, when, when.date(), None, "getTable", "unityCatalog", None, None, None),
        ("e2", when, when.date(), ("a@x",), "getTable", "unityCatalog", {"name": "t"}, "1.1.1.1", (200,)),
    ], schema)
    table, quarantine = f"{scratch_dir}/audit", f"{scratch_dir}/quarantine"
    ingest.ingest_audit(spark, raw, table, quarantine)
    ingest.ingest_audit(spark, raw, table, quarantine)
    assert [r.event_id for r in spark.read.parquet(table).collect()] == ["e2"]
    assert spark.read.parquet(quarantine).count() == 2


def test_lineage_merge_quarantines_rows_without_edge_ends(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "odd"), "lineage_log")
    table, quarantine = f"{scratch_dir}/lineage", f"{scratch_dir}/quarantine"
    ingest.ingest_lineage(spark, raw, table, quarantine)
    ingest.ingest_lineage(spark, raw, table, quarantine)
    clean = ingest.clean_lineage(raw)
    valid = clean.filter(ingest.lineage_is_valid(clean))
    got = ingest.read_ingested(spark, table, ingest.LINEAGE_COLUMNS)
    assert got.count() == valid.select("record_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == clean.filter(~ingest.lineage_is_valid(clean)).count()


def split_table(spark, data_root, name, folder, pieces):
    """Write a log as several files, in its own row order, to stream them file by file."""
    table = pq.read_table(os.path.join(data_root, "odd", f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(paths, source_dir, upto):
    os.makedirs(source_dir, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(source_dir, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_streams_store_their_sessions_and_edges(spark, data_root, scratch_dir):
    """After every start, the stored table is the job's whole result over what has arrived."""
    for job, log, name in (("access_sessions_stream", "audit_log", "sessions"), ("lineage_edge_stream", "lineage_log", "edges")):
        run = getattr(plans_logs, f"{job}_job")
        source, target = f"{scratch_dir}/{name}-source", f"{scratch_dir}/{name}-target"
        parts = split_table(spark, data_root, log, f"{scratch_dir}/{name}-parts", 2)
        for held in (1, 2):
            stage(parts, f"{source}/{log}.parquet", held)
            run(spark, source, target=target)
            stored = TableStore(spark, target).read(name)
            assert row_bag(stored.collect()) == row_bag(run(spark, source).collect())


def test_unfinished_versions_are_not_read(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.holds("a.b")
    with pytest.raises(LookupError):
        store.read("a.b")
    store.replace(spark.range(3), "a.b")
    store.replace(spark.range(9), "a.b")
    newest = store.versions("a.b")[-1].removeprefix("file:")
    os.remove(f"{newest}/_SUCCESS")  # as if the write was still going on
    assert store.read("a.b").count() == 3


def test_audit_datasets_read_the_clean_partitioned_table(spark, data_root, scratch_dir):
    from datetime import datetime, timezone

    from custodian.operators import governance as gov
    from test_plans_and_laws import plan_of
    as_of = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)
    raw = audit(spark, data_root)
    table = f"{scratch_dir}/audit"
    ingest.ingest_audit(spark, raw, table, f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(table)
    from_clean = gov.audit_trail(clean, as_of, limit=None)
    from_raw = gov.audit_trail(raw.dropDuplicates(["event_id"]), as_of, limit=None)
    assert row_bag(from_clean.collect()) == row_bag(from_raw.collect())
    assert "PartitionFilters: [isnotnull(event_date" in plan_of(from_clean)


def test_governance_inputs_accept_the_clean_audit_table(spark, data_root, scratch_dir):
    from custodian.plans.dashboard import BUNDLED_SETTINGS, Datasets, GovernanceInputs
    from custodian.sources.tables import require_columns

    raw = audit(spark, data_root, "sf0.01")
    ingest.ingest_audit(spark, raw, f"{scratch_dir}/audit", f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(f"{scratch_dir}/audit")
    require_columns({"audit_log": clean})
    # The clean table holds each event once, so compare with the raw log without redeliveries.
    once = raw.dropDuplicates(["event_id"])
    from_raw = Datasets(GovernanceInputs(*([None] * 4), once, None, None, None), BUNDLED_SETTINGS)
    from_clean = Datasets(GovernanceInputs(*([None] * 4), clean, None, None, None), BUNDLED_SETTINGS)
    assert row_bag(from_clean.audit_trail.collect()) == row_bag(from_raw.audit_trail.collect())


@pytest.mark.parametrize("job, log", [
    ("audit_stream_ingest", "audit_log"), ("access_over_time_stream", "audit_log"),
    ("consumption_stream", "usage_log"), ("lineage_edge_stream", "lineage_log")])
def test_a_second_start_takes_up_old_files_and_counts_each_row_once(spark, data_root, scratch_dir, job, log):
    run = getattr(plans_logs, f"{job}_job")
    parts = split_table(spark, data_root, log, f"{scratch_dir}/parts", 2)
    source, target = f"{scratch_dir}/source", f"{scratch_dir}/target"
    stage(parts, f"{source}/{log}.parquet", 1)
    run(spark, source, target=target).collect()
    month_ago = os.stat(parts[0]).st_mtime - 30 * 86400
    os.utime(parts[1], (month_ago, month_ago))
    stage(parts, f"{source}/{log}.parquet", 2)
    resumed = run(spark, source, target=target)
    assert row_bag(resumed.collect()) == row_bag(run(spark, os.path.join(data_root, "odd")).collect())


def test_merge_uses_hash_aggregates_and_raises_other_errors(spark, data_root, scratch_dir):
    from test_plans_and_laws import plan_of
    clean = ingest.clean_audit(audit(spark, data_root))
    assert "SortAggregate" not in plan_of(clean.distinct())
    with pytest.raises(AnalysisException, match="COLUMN_ALREADY_EXISTS"):
        ingest.existing_table(spark, scratch_dir, "key string, key string")
    assert ingest.existing_table(spark, f"{scratch_dir}/absent", clean.schema) is None
