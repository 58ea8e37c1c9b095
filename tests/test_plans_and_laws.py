"""Physical plans stay JVM-side and pruned; report tables agree with each other."""

import contextlib
import io
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from custodian.plans import dashboard, refresh
from custodian.plans.dashboard import BUNDLED_SETTINGS, Datasets, GovernanceInputs, widgets
from custodian.sources.store import TableStore
from custodian.sources.tables import MissingColumnsError, read_tables, require_columns
from custodian.sources.tables import check_system_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def datasets(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return Datasets(GovernanceInputs.load(spark, base), BUNDLED_SETTINGS)


def test_audit_trail_is_a_pruned_top_k(datasets):
    plan = plan_of(datasets.audit_trail)
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(service_name,unityCatalog)" in plan
    assert "In(action_name, [" in plan
    assert "user_identity:struct<email:string>" in plan
    assert "GreaterThanOrEqual(event_date,2026-12-01)" in plan
    assert "user_agent" not in plan and "request_id" not in plan


def test_lineage_window_reaches_the_scan(datasets):
    plan = plan_of(datasets.table_lineage)
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(event_date,2026-12-01)" in plan
    assert "StringStartsWith(source_table_full_name,prod)" in plan
    assert "entity_run_id" not in plan


def test_no_python_evaluation_or_cartesian_products(datasets):
    ds = datasets.as_dict()
    frames = list(ds.values()) + list(widgets(ds).values())
    for df in frames:
        plan = plan_of(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_owned_schemas_aggregates_tables_before_the_join(datasets):
    plan = plan_of(datasets.owned_schemas)
    first_agg = plan.index("HashAggregate")
    first_join = min(plan.index(j) for j in ("HashJoin", "SortMergeJoin") if j in plan)
    assert first_agg < first_join or "partial_count" in plan


def count_of(df):
    return df.collect()[0][0]


def total(df, column):
    return sum(r[column] for r in df.collect())


def test_report_tables_add_up(datasets):
    w = widgets(datasets.as_dict())
    assert total(w["freshness_overview"], "table_count") == count_of(w["total_tables"])
    assert total(w["grants_by_grantee"], "grant_count") == count_of(w["total_grants"])
    audit_total = count_of(w["total_audit_events"])
    assert audit_total == 1000
    for name, col in (("access_over_time", "event_count"), ("top_accessing_users", "access_count"),
                      ("events_by_type", "event_count"), ("date_options", "match_count")):
        assert total(w[name], col) == audit_total
    assert total(w["most_active_users"], "query_count") == total(w["queries_over_time"], "query_count")
    assert total(w["owner_options"], "match_count") == count_of(w["schemas_owned"])


def test_owner_scorecard_rows_equal_filtered_counters(spark, data_root, datasets):
    from custodian.operators import insights, reports
    card = insights.owner_scorecard(datasets.owned_schemas, datasets.schema_permissions,
                                    datasets.table_freshness).collect()
    assert sum(r.total_tables for r in card) == datasets.table_freshness.count()
    owner = dashboard.SAMPLE_OWNER
    row = [r for r in card if r.business_owner == owner][0]
    fresh = reports.filter_owner(datasets.table_freshness, owner)
    assert row.total_tables == count_of(reports.total_tables(fresh))
    assert row.freshness_issues == count_of(reports.freshness_issues(fresh))
    assert row.schemas_owned == count_of(reports.schemas_owned(
        reports.filter_owner(datasets.owned_schemas, owner)))


def test_column_contracts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, base, ["audit_log", "usage_log"])
    rows = check_system_tables(spark, tables).collect()
    assert all(r.present for r in rows) and len(rows) == 12
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("usage_log", "usage_quantity")] == "decimal(18,6)"
    assert types[("audit_log", "request_params")] == "map<string,string>"
    broken = {"audit_log": tables["audit_log"].drop("source_ip_address")}
    with pytest.raises(MissingColumnsError, match="audit_log.source_ip_address"):
        require_columns(broken)


def test_refresh_stops_before_writing_on_missing_columns(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    inputs = GovernanceInputs.load(spark, base)
    broken = replace(inputs, audit_log=inputs.audit_log.drop("response"))
    with pytest.raises(MissingColumnsError, match="response.status_code"):
        refresh.governance_refresh(spark, broken, BUNDLED_SETTINGS, TableStore(spark, scratch_dir))
    assert os.listdir(scratch_dir) == []


@pytest.mark.parametrize("sub", ["sf0.01", "sf0.1", "odd"])
def test_approximate_summaries_stay_within_their_bounds(spark, data_root, sub):
    from pyspark.sql import functions as F

    from custodian.operators import insights
    ds = Datasets(GovernanceInputs.load(spark, os.path.join(data_root, sub), ("audit_log", "query_log")),
                  BUNDLED_SETTINGS)
    events = ds.audit_trail_full
    exact = events.agg(F.count_distinct("user_email")).first()[0]
    approx = insights.unique_users_approx(events).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    named = events.filter(F.col("object_accessed").isNotNull())
    n = named.count()
    counts = {r[0]: r[1] for r in named.groupBy("object_accessed").count().collect()}
    top = {r.object_accessed: r.est_count for r in insights.top_objects_approx(events).collect()}
    assert {o for o, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[o] >= 0.005 * n and abs(top[o] - counts[o]) <= 0.001 * n for o in top)
    history = ds.inputs.query_log.filter((F.col("execution_status") == "FINISHED")
                                         & F.col("total_duration_ms").isNotNull())
    durations = {}
    for r in history.select("executed_by", "total_duration_ms").collect():
        durations.setdefault(r[0], []).append(r[1])
    for row in insights.query_duration_quantiles(ds.inputs.query_log).collect():
        values = sorted(durations[row.executed_by])
        assert row.query_count == len(values)
        for q, got in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            target = max(1, -(-int(q * 1000) * len(values) // 1000))
            slack = max(1, len(values) // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_views_for_ad_hoc_sql(spark, datasets):
    names = datasets.register_views()
    assert {"audit_log", "owned_schemas", "consumption"} <= set(names)
    via_sql = spark.sql("SELECT count(*) FROM table_freshness WHERE freshness_status = 'Critical'")
    assert via_sql.first()[0] == datasets.table_freshness.filter("freshness_status = 'Critical'").count()


def test_literal_catalog_setting(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    inputs = GovernanceInputs.load(spark, base, ("lineage_log", "query_log"))
    loose = Datasets(inputs, BUNDLED_SETTINGS)
    strict = Datasets(inputs, replace(BUNDLED_SETTINGS, literal_catalog=True, lineage_cap=None))
    full = Datasets(inputs, replace(BUNDLED_SETTINGS, lineage_cap=None))
    assert strict.table_lineage.count() <= full.table_lineage.count()
    assert strict.query_activity.agg({"query_count": "sum"}).first()[0] <= \
        loose.query_activity.agg({"query_count": "sum"}).first()[0]
    assert strict.table_lineage.filter(
        ~(_names_catalog("source_table_full_name") | _names_catalog("target_table_full_name"))).count() == 0


def _names_catalog(column):
    """Whether a name column starts with the literal catalog prefix (NULL counts as no)."""
    from pyspark.sql import functions as F
    return F.coalesce(F.col(column).startswith("prod_sales."), F.lit(False))


def test_inputs_from_a_catalog_namespace(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("schema_tag_log", "schema_registry", "table_registry"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).createOrReplaceGlobalTempView(name)
    names = ("schema_tag_log", "schema_registry", "table_registry")
    from_catalog = Datasets(GovernanceInputs.load(spark, "catalog:global_temp", names), BUNDLED_SETTINGS)
    from_files = Datasets(GovernanceInputs.load(spark, base, names), BUNDLED_SETTINGS)
    assert sorted(map(tuple, from_catalog.owned_schemas.collect()), key=str) == \
        sorted(map(tuple, from_files.owned_schemas.collect()), key=str)


def test_check_reports_a_missing_table_as_absent_columns(spark, data_root, scratch_dir):
    import shutil
    for name in ("audit_log", "usage_log"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), scratch_dir)
    rows = dashboard.check_system_tables_job(spark, scratch_dir).collect()
    assert len(rows) == 48
    present = {r.table_name for r in rows if r.present}
    assert present == {"audit_log", "usage_log"}
    assert all(r.data_type is None for r in rows if not r.present)


def test_platform_refresh_reads_each_log_once(spark, data_root):
    """A row that several catalogs match is in the part of each; the log itself is scanned in one job."""
    log = spark.createDataFrame([("a.s.t", "b.s.t"), ("a.s.t", None), (None, None), ("c.s.t", "c.s.u")], "src string, dst string")
    parts = refresh.by_catalog(log, lambda c: F.col("src").startswith(c) | F.col("dst").startswith(c), ["a", "b", "z"])
    assert {c: part.count() for c, part in parts.items()} == {"a": 2, "b": 1, "z": 0}
    assert all(part.schema == log.schema and "ExistingRDD" not in plan_of(part) for part in parts.values())
