"""Catalog record operators: idempotence, exact keys, and the demo scenario.

The hand-written tags, grants and runs are made up for the tests.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import row_bag
from custodian.operators import catalog
from custodian.operators.generators import DEMO_SIZES
from custodian.plans.demo import build_demo
from custodian.sources.store import TableStore
from custodian.sources.tables import read_table

AS_OF = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)


def test_register_schemas_adds_once_and_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    registry = read_table(spark, base, "schema_registry")
    requested = read_table(spark, base, "table_registry").selectExpr(
        "table_catalog AS catalog_name", "table_schema AS schema_name")
    once = catalog.register_schemas(registry, requested, AS_OF).cache()
    twice = catalog.register_schemas(once, requested, AS_OF)
    assert row_bag(once.collect()) == row_bag(twice.collect())
    added = once.count() - registry.count()
    assert added == requested.distinct().join(registry, ["catalog_name", "schema_name"], "left_anti").count()
    assert added > 0


def test_set_schema_tags_replaces_keys_and_keeps_misspellings(spark):
    tags = spark.createDataFrame([
        ("c", "s", "business_owner", "old"), ("c", "s", "business_owner", "old"),
        ("c", "s", "Business_Owner", "x"), ("c", "t", "tier", "gold"), ("c", "t", "tier", "gold")],
        "catalog_name string, schema_name string, tag_name string, tag_value string")
    schemata = spark.createDataFrame([("c", "s", "new"), ("c", "u", "fresh"), ("c", "t", None)],
                                     "catalog_name string, schema_name string, schema_owner string")
    updates = catalog.owner_tag_updates(schemata)
    once = catalog.set_schema_tags(tags, updates)
    expected = [("c", "s", "business_owner", "new"), ("c", "s", "Business_Owner", "x"),
                ("c", "t", "tier", "gold"), ("c", "t", "tier", "gold"),
                ("c", "u", "business_owner", "fresh")]
    assert row_bag(once.collect()) == row_bag(expected)
    assert row_bag(catalog.set_schema_tags(once, updates).collect()) == row_bag(expected)


def test_apply_grants_adds_missing_use_schema_once(spark):
    cols = "grantor string, grantee string, catalog_name string, schema_name string, " \
           "privilege_type string, is_grantable string, inherited_from string"
    grants = spark.createDataFrame([
        ("admin", "g1", "c", "s", "SELECT", "NO", "NONE"),
        ("admin", "g1", "c", "s", "SELECT", "NO", "NONE"),
        ("root", "g2", "c", "s", "ALL PRIVILEGES", "YES", None),
        ("root", "g2", "c", "s", "USE SCHEMA", "NO", "c"),
        ("admin", "G1", "c", "s", "MODIFY", "NO", "NONE")], cols)
    once = catalog.apply_grants(grants, catalog.use_schema_requests(grants))
    added = once.exceptAll(grants).collect()
    assert [tuple(r) for r in added] == [("admin", "g1", "c", "s", "USE SCHEMA", "NO", "NONE")]
    again = catalog.apply_grants(once, catalog.use_schema_requests(once))
    assert row_bag(again.collect()) == row_bag(once.collect())


def test_lineage_edges_one_per_distinct_source(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    runs = spark.createDataFrame([
        (["a.b.c", "a.b.c", None, "x"], "t.u.v", "JOB", t),
        ([], "t.u.v", None, t)],
        "sources array<string>, target_table_full_name string, entity_type string, event_time timestamp")
    rows = sorted(tuple(r)[:6] for r in catalog.lineage_edges(runs).collect())
    assert rows == [("a.b.c", "t.u.v", "a", "b", "t", "u"), ("x", "t.u.v", "x", "", "t", "u")]


def test_table_inventory_breaks_ties_by_writer_then_type(spark):
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 1, 2, tzinfo=timezone.utc)
    writes = spark.createDataFrame([
        ("c", "s", "t", "c.s.t", t1, "aaa", "MANAGED"),
        ("c", "s", "t", "c.s.t", t2, None, "VIEW"),
        ("c", "s", "t", "c.s.t", t2, "zed", "EXTERNAL"),
        ("c", "s", "t", "c.s.t", t2, "zed", "MANAGED"),
        ("c", "s", "u", None, t2, "x", "MANAGED")],
        "target_table_catalog string, target_table_schema string, target_table_name string, "
        "target_table_full_name string, event_time timestamp, created_by string, target_type string")
    rows = [tuple(r) for r in catalog.table_inventory(writes).collect()]
    assert len(rows) == 1
    assert rows[0][3:] == ("EXTERNAL", t2.replace(tzinfo=None), "zed")


def test_demo_scenario(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    counts = {r.table_name: r.row_count for r in build_demo(spark, store, DEMO_SIZES, "demo", AS_OF).collect()}
    assert counts["sales_data.customers"] == 500 and counts["sales_data.customer_ltv"] == 500
    assert counts["marketing_data.campaign_roi"] == 100
    assert counts["finance_data.budget_variance"] == 10
    orders = store.read("sales_data.orders")
    statuses = {r.status: r["count"] for r in orders.groupBy("status").count().collect()}
    assert statuses == {"completed": 3572, "pending": 714, "cancelled": 714}
    assert store.read("marketing_data.leads").filter("stage = 'Qualified'").count() == 667
    assert store.read("finance_data.transactions").filter("type = 'debit'").count() == 5000
    assert store.read("hr_data.employees").filter("status = 'inactive'").count() == 30
    spend = store.read("finance_data.budget_variance").filter("actual_spend > 0")
    assert {r.department for r in spend.collect()} <= {"Marketing"}
    grants = store.read("system.schema_privileges")
    by_privilege = {r.privilege_type: r["count"] for r in grants.groupBy("privilege_type").count().collect()}
    assert by_privilege == {"USE SCHEMA": 8, "SELECT": 5, "ALL PRIVILEGES": 3}
    assert store.read("system.schemata").count() == 4
    assert store.read("system.schema_tags").count() == 4
    assert store.read("system.table_lineage").count() == 7
    assert store.read("system.tables").count() == 11
    first = {n: row_bag(store.read(n).collect()) for n in ("sales_data.order_summary", "system.table_lineage")}
    build_demo(spark, store, DEMO_SIZES, "demo", AS_OF)
    assert {n: row_bag(store.read(n).collect()) for n in first} == first


def test_demo_records_feed_the_governance_datasets(spark, scratch_dir):
    from custodian.operators import governance as gov
    store = TableStore(spark, scratch_dir)
    build_demo(spark, store, DEMO_SIZES, "demo", AS_OF)
    tags, schemata = store.read("system.schema_tags"), store.read("system.schemata")
    owned = gov.owned_schemas(tags, schemata, store.read("system.tables"))
    counts = {r.schema_name: r.table_count for r in owned.collect()}
    assert counts == {"sales_data": 4, "marketing_data": 3, "finance_data": 3, "hr_data": 1}
    perms = gov.schema_permissions(store.read("system.schema_privileges"), tags)
    assert perms.count() == 16
    lineage = store.read("system.table_lineage").withColumn("event_date", F.to_date("event_time"))
    assert gov.table_lineage(lineage, "demo", AS_OF, limit=None).count() == 7
