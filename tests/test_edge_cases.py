"""Small hand-written inputs for the semantics that are easy to get wrong.

Every row here (users, e-mails, tables, amounts) is made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodian.operators import governance as gov
from custodian.operators import marts, reports

AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)
UTC = timezone.utc

TAGS = "catalog_name string, schema_name string, tag_name string, tag_value string"
TABLES = ("table_catalog string, table_schema string, table_name string, table_type string, "
          "last_altered timestamp, last_altered_by string")
SCHEMATA = "catalog_name string, schema_name string, comment string, created timestamp"
AUDIT = ("event_time timestamp, event_date date, user_identity struct<email:string>, "
         "action_name string, request_params map<string,string>, service_name string, "
         "source_ip_address string, response struct<status_code:int>")
LINEAGE = ("source_table_full_name string, target_table_full_name string, "
           "source_table_catalog string, source_table_schema string, target_table_catalog string, "
           "target_table_schema string, entity_type string, event_time timestamp, event_date date")


def ago(hours=0, minutes=0):
    return AS_OF - timedelta(hours=hours, minutes=minutes)


def test_freshness_boundaries(spark):
    tags = spark.createDataFrame([("c", "s", "business_owner", "o")], TAGS)
    ages = {"t1": ago(23, 59), "t2": ago(24), "t3": ago(71, 59), "t4": ago(72), "t5": None,
            "t6": ago(-1)}
    tables = spark.createDataFrame([("c", "s", n, "MANAGED", t, "u") for n, t in ages.items()], TABLES)
    got = {r.table_name: (r.freshness_status, r.hours_since_update)
           for r in gov.table_freshness(tables, tags, AS_OF).collect()}
    assert got == {"t1": ("Fresh", 23), "t2": ("Stale", 24), "t3": ("Stale", 71),
                   "t4": ("Critical", 72), "t5": ("Critical", None), "t6": ("Fresh", -1)}


def test_freshness_sorts_newest_first_nulls_last(spark):
    tags = spark.createDataFrame([("c", "s", "business_owner", "o")], TAGS)
    tables = spark.createDataFrame(
        [("c", "s", "old", "MANAGED", ago(100), "u"), ("c", "s", "none", "EXTERNAL", None, "u"),
         ("c", "s", "new", "MANAGED", ago(1), "u"), ("c", "s", "view", "VIEW", ago(1), "u")], TABLES)
    names = [r.table_name for r in gov.table_freshness(tables, tags, AS_OF).collect()]
    assert names == ["new", "old", "none"]


def test_ownership_rules(spark):
    tags = spark.createDataFrame([
        ("c", "owned", "business_owner", "a@x"),
        ("c", "owned", "business_owner", "a@x"),      # repeated tag row: two output rows
        ("c", "viewonly", "business_owner", "b@x"),
        ("c", "misspelt", "Business_Owner", "c@x"),
        ("c", "ghost", "business_owner", "d@x"),      # schema absent from the registry
        ("other", "owned", "business_owner", None),
    ], TAGS)
    schemata = spark.createDataFrame(
        [("c", n, f"{n} data", AS_OF) for n in ("owned", "viewonly", "misspelt", "untagged")]
        + [("other", "owned", None, AS_OF)], SCHEMATA)
    tables = spark.createDataFrame([
        ("c", "owned", "t1", "MANAGED", ago(1), "u"), ("c", "owned", "t2", "EXTERNAL", ago(1), "u"),
        ("c", "owned", "v", "VIEW", ago(1), "u"), ("c", "viewonly", "v", "VIEW", ago(1), "u"),
        ("other", "owned", "t", "MANAGED", ago(1), "u")], TABLES)
    rows = sorted((r.catalog_name, r.schema_name, r.business_owner, r.table_count)
                  for r in gov.owned_schemas(tags, schemata, tables).collect())
    assert rows == [("c", "owned", "a@x", 2), ("c", "owned", "a@x", 2),
                    ("c", "viewonly", "b@x", 0), ("other", "owned", None, 1)]


def audit_rows(spark, rows):
    return spark.createDataFrame(rows, AUDIT)


def event(t, action="getTable", params=None, email="u@x", service="unityCatalog", status=200,
          day=None):
    return (t, day or t.date(), None if email is None else (email,), action, params, service,
            "10.0.0.1", (status,))


def test_audit_object_and_identity(spark):
    t = ago(1)
    df = audit_rows(spark, [
        event(t, params={"full_name_arg": "a.b.c", "name": "c"}),
        event(t - timedelta(seconds=1), params={"name": "only"}),
        event(t - timedelta(seconds=2), params={}),
        event(t - timedelta(seconds=3), params=None, email=None),
        event(t - timedelta(seconds=4), action="login"),
        event(t - timedelta(seconds=5), service="other"),
    ])
    got = [(r.object_accessed, r.user_email) for r in gov.audit_trail(df, AS_OF).collect()]
    assert got == [("a.b.c", "u@x"), ("only", "u@x"), (None, "u@x"), (None, None)]


def test_audit_window_is_inclusive_without_upper_bound(spark):
    day = AS_OF.date()
    rows = [event(datetime(d.year, d.month, d.day, 1, tzinfo=UTC)) for d in
            (day - timedelta(days=31), day - timedelta(days=30), day + timedelta(days=1))]
    got = sorted(r.event_date for r in gov.audit_trail(audit_rows(spark, rows), AS_OF).collect())
    assert got == [day - timedelta(days=30), day + timedelta(days=1)]


def test_audit_cap_and_date_filter_after_cap(spark):
    base = ago(2)
    rows = [event(base - timedelta(minutes=i)) for i in range(1000)]
    rows.append(event(datetime(2026, 12, 2, 1, tzinfo=UTC)))  # the oldest; cut by the cap
    df = audit_rows(spark, rows)
    capped = gov.audit_trail(df, AS_OF)
    assert reports.total_audit_events(capped).first().audit_events == 1000
    assert reports.total_audit_events(gov.audit_trail(df, AS_OF, limit=None)).first()[0] == 1001
    assert reports.filter_dates(capped, date(2026, 12, 2), date(2026, 12, 2)).count() == 0
    full = gov.audit_trail(df, AS_OF, limit=None)
    assert reports.filter_dates(full, date(2026, 12, 2), date(2026, 12, 2)).count() == 1


def test_ties_at_the_cut_do_not_depend_on_partitioning(spark):
    t = ago(1)
    rows = [event(t, email=f"user{i:02d}@x") for i in range(30)]
    df = audit_rows(spark, rows)
    one = gov.audit_trail(df.coalesce(1), AS_OF, limit=7).collect()
    many = gov.audit_trail(df.repartition(5), AS_OF, limit=7).collect()
    assert one == many
    assert [r.user_email for r in one] == [f"user{i:02d}@x" for i in range(7)]


def test_catalog_pattern_underscore_matches_any_character(spark):
    t = ago(1)
    df = spark.createDataFrame([
        ("aXb.s.t", None, "aXb", "s", None, None, "JOB", t, t.date()),
        (None, "a_b.s.t", None, None, "a_b", "s", None, t, t.date()),
        ("ab.s.t", "zz.s.t", "ab", "s", "zz", "s", "JOB", t, t.date()),
    ], LINEAGE)
    loose = gov.table_lineage(df, "a_b", AS_OF).collect()
    strict = gov.table_lineage(df, "a_b", AS_OF, literal=True).collect()
    assert len(loose) == 2 and len(strict) == 1
    assert strict[0].source_table_full_name is None


def test_null_user_is_a_group_but_not_a_user(spark):
    t = ago(1)
    df = audit_rows(spark, [event(t, email=None), event(t, email="A@x"), event(t, email="a@x")])
    trail = gov.audit_trail(df, AS_OF)
    assert reports.unique_users(trail).first().unique_users == 2
    users = {r.user_email: r.access_count for r in reports.top_accessing_users(trail).collect()}
    assert users == {None: 1, "A@x": 1, "a@x": 1}


def test_counters_on_empty_input(spark):
    tags = spark.createDataFrame([], TAGS)
    tables = spark.createDataFrame([], TABLES)
    fresh = gov.table_freshness(tables, tags, AS_OF)
    assert reports.total_tables(fresh).collect()[0][0] == 0
    assert reports.freshness_issues(fresh).collect()[0][0] == 0


def test_log_health_has_two_rows_on_empty_logs(spark):
    empty_audit = spark.createDataFrame([], AUDIT)
    empty_lineage = spark.createDataFrame([], LINEAGE)
    rows = {r.system_table: r.row_count for r in gov.log_health(empty_audit, empty_lineage, AS_OF).collect()}
    assert rows == {"audit": 0, "table_lineage": 0}


ORDERS = ("order_id bigint, customer_id bigint, order_date date, amount decimal(12,2), "
          "region string, status string, product_category string")
CUSTOMERS = "customer_id bigint, name string, segment string, region string"


def test_customer_ltv_counts_every_status_and_keeps_customers_without_orders(spark):
    customers = spark.createDataFrame([(1, "a", "SMB", "EMEA"), (2, "b", "SMB", "EMEA"),
                                       (1, "a", "SMB", "EMEA")], CUSTOMERS)
    orders = spark.createDataFrame([
        (10, 1, date(2025, 1, 1), Decimal("5.00"), "x", "cancelled", "p"),
        (11, 1, date(2025, 2, 1), None, "x", "completed", "p"),
        (12, 9, date(2025, 2, 1), Decimal("7.00"), "x", "completed", "p"),
        (13, None, None, Decimal("1.00"), None, None, None)], ORDERS)
    got = {r.customer_id: tuple(r)[4:] for r in marts.customer_ltv(customers, orders).collect()}
    assert got == {1: (4, Decimal("10.00"), date(2025, 1, 1), date(2025, 2, 1)),
                   2: (0, Decimal("0.00"), None, None)}


def test_order_summary_groups_nulls_and_counts_exact_statuses(spark):
    orders = spark.createDataFrame([
        (1, 1, date(2025, 1, 5), Decimal("1.00"), "emea", "completed", "p"),
        (2, 1, date(2025, 1, 9), Decimal("2.00"), "emea", "Completed", "p"),
        (3, 1, None, None, None, "cancelled", None),
        (3, 1, None, None, None, "cancelled", None)], ORDERS)
    rows = {(r.region, r.month): r for r in marts.order_summary(orders).collect()}
    jan = rows[("emea", datetime(2025, 1, 1))]
    assert (jan.order_count, jan.completed_orders, jan.total_revenue,
            jan.avg_order_value) == (2, 1, Decimal("3.00"), Decimal("1.500000"))
    empty = rows[(None, None)]
    assert (empty.order_count, empty.cancelled_orders, empty.total_revenue,
            empty.avg_order_value) == (2, 2, None, None)


def test_campaign_cost_per_lead_rounds_half_up(spark):
    campaigns = spark.createDataFrame([(1, "c1", "Email", 201.0), (2, "c2", "Email", 50.0)],
                                      "campaign_id bigint, campaign_name string, channel string, spend double")
    leads = spark.createDataFrame([(1, "Qualified")] * 3 + [(1, "New")] * 197,
                                  "campaign_id bigint, stage string")
    got = {r.campaign_id: tuple(r)[4:] for r in marts.campaign_roi(campaigns, leads).collect()}
    assert got == {1: (200, 3, 1.01), 2: (0, 0, None)}


def test_budget_variance_fiscal_years_and_zero_budget(spark):
    budgets = spark.createDataFrame(
        [("Marketing", "FY2025", Decimal("1000.00"), Decimal("1.00")),
         ("Legal", "FY2025", Decimal("0.00"), None),
         ("Marketing", "FY2026", Decimal("10.00"), None)],
        "department string, fiscal_year string, allocated decimal(14,2), spent decimal(14,2)")
    ledger = spark.createDataFrame(
        [(date(2023, 5, 1), Decimal("-100.00"), "Marketing", "debit"),
         (None, Decimal("-23.45"), "Marketing", "debit"),
         (date(2025, 5, 1), Decimal("-500.00"), "Marketing", "DEBIT"),
         (date(2025, 5, 1), Decimal("9.00"), "Legal", "debit")],
        "txn_date date, amount decimal(14,2), category string, type string")
    got = {(r.department, r.fiscal_year): (r.actual_spend, r.variance, r.utilization_pct)
           for r in marts.budget_variance(budgets, ledger).collect()}
    assert got == {("Marketing", "FY2025"): (Decimal("123.45"), Decimal("876.55"), Decimal("12.3")),
                   ("Legal", "FY2025"): (Decimal("9.00"), Decimal("-9.00"), None),
                   ("Marketing", "FY2026"): (Decimal("0.00"), Decimal("10.00"), Decimal("0.0"))}


def test_owner_filter_reaches_only_the_filtered_dataset(spark):
    tags = spark.createDataFrame([("c", "s1", "business_owner", "a"),
                                  ("c", "s2", "business_owner", " A")], TAGS)
    schemata = spark.createDataFrame([("c", "s1", None, AS_OF), ("c", "s2", None, AS_OF)], SCHEMATA)
    tables = spark.createDataFrame([("c", "s1", "t", "MANAGED", ago(1), "u"),
                                    ("c", "s2", "t", "MANAGED", ago(1), "u")], TABLES)
    owned = gov.owned_schemas(tags, schemata, tables)
    assert reports.schemas_owned(reports.filter_owner(owned, "a")).first()[0] == 1
    assert reports.total_tables(gov.table_freshness(tables, tags, AS_OF)).first()[0] == 2
    options = {r.business_owner: r.match_count for r in reports.owner_options(owned).collect()}
    assert options == {"a": 1, " A": 1}


@pytest.mark.parametrize("literal,expected", [(False, 2), (True, 1)])
def test_query_activity_pattern(spark, literal, expected):
    start = ago(1)
    history = spark.createDataFrame(
        [("u", start, 1000, 5, "select * from prod_sales.a.b", "FINISHED"),
         ("u", start, None, None, "-- prod1sales\nselect 1", "FINISHED"),
         ("u", start, 1000, 5, "select * from prod_sales.a.b", "FAILED")],
        "executed_by string, start_time timestamp, total_duration_ms bigint, read_rows bigint, "
        "statement_text string, execution_status string")
    row = gov.query_activity(history, "prod_sales", AS_OF, literal=literal).first()
    assert row.query_count == expected
    assert row.total_duration_secs == Decimal("1.000000")
    assert row.query_date == datetime(2026, 12, 31)


@pytest.mark.parametrize("catalog", ["prod_sales", "a%b", "x_y_z", "plain"])
def test_mentions_prefilter_agrees_with_the_pattern(spark, catalog):
    texts = ["select 1", "prod_sales.a", "prodXsales", "sales prod", "PROD_SALES", None,
             "a%b", "aXYZb", "ab", "x_y_z", "x1y2z", "xyz", "plain text", "plai"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(gov.mentions(F.col("t"), catalog)).collect()]
    want = [r[0] for r in df.select(F.col("t").like(f"%{catalog}%")).collect()]
    assert [bool(g) for g in got] == [bool(w) for w in want]


def test_owner_access_counts_each_event_once_despite_repeated_tags(spark):
    from custodian.operators import insights
    tags = spark.createDataFrame([("c", "s", "business_owner", "o"), ("c", "s", "business_owner", "o"),
                                  ("c", "t", "business_owner", "p")], TAGS)
    t = ago(1)
    trail = gov.audit_trail(audit_rows(spark, [
        event(t, params={"full_name_arg": "c.s.x"}), event(t, params={"full_name_arg": "c.s.y"}),
        event(t, params={"full_name_arg": "c.s.x"}, email="v@x"),
        event(t, params={"full_name_arg": "c.t.z"}), event(t, params={"name": "bare"}),
        event(t, params={"full_name_arg": "c.s.x"}, email=None)]), AS_OF, limit=None)
    got = {(r.business_owner, r.user_email): (r.access_events, r.distinct_objects)
           for r in insights.owner_access(trail, tags).collect()}
    assert got == {("o", "u@x"): (2, 2), ("o", "v@x"): (1, 1), ("p", "u@x"): (1, 1)}


def test_grant_gaps_and_dormant_tables(spark):
    from custodian.operators import insights
    grants = spark.createDataFrame([
        ("admin", "g1", "c", "s", "SELECT", "NO", "NONE"),
        ("admin", "g2", "c", "s", "SELECT", "NO", "NONE"),
        ("admin", "g2", "c", "s", "USE SCHEMA", "NO", "NONE"),
        ("admin", "g3", "c", "u", "ALL PRIVILEGES", "NO", "NONE")],
        "grantor string, grantee string, catalog_name string, schema_name string, "
        "privilege_type string, is_grantable string, inherited_from string")
    tags = spark.createDataFrame([("c", "s", "business_owner", "o")], TAGS)
    gaps = [(r.business_owner, r.grantee, r.read_grants)
            for r in insights.grant_gaps(grants, tags).collect()]
    assert gaps == [("o", "g1", 1)]
    tables = spark.createDataFrame([("c", "s", "read", "MANAGED", ago(1), "u"),
                                    ("c", "s", "idle", "MANAGED", ago(100), "u")], TABLES)
    fresh = gov.table_freshness(tables, tags, AS_OF)
    trail = gov.audit_trail(audit_rows(spark, [
        event(ago(1), params={"full_name_arg": "c.s.read"}),
        event(ago(1), action="getSchema", params={"full_name_arg": "c.s.idle"})]), AS_OF, limit=None)
    assert [r.table_name for r in insights.dormant_tables(fresh, trail).collect()] == ["idle"]


def test_unowned_schemas_show_near_miss_owner_tags(spark):
    from custodian.operators import insights
    tags = spark.createDataFrame([("c", "owned", "business_owner", "o"),
                                  ("c", "typo", "Business_Owner ", "x@y"),
                                  ("c", "typo", "tier", "gold")], TAGS)
    schemata = spark.createDataFrame([("c", "owned", "o"), ("c", "typo", None), ("c", "bare", "b@y")],
                                     "catalog_name string, schema_name string, schema_owner string")
    tables = spark.createDataFrame([("c", "typo", "t", "MANAGED", ago(1), "u")], TABLES)
    got = {r.schema_name: (r.schema_owner, r.base_tables, r.near_miss_tag, r.near_miss_value)
           for r in insights.unowned_schemas(tags, schemata, tables).collect()}
    assert got == {"typo": (None, 1, "Business_Owner ", "x@y"), "bare": ("b@y", 0, None, None)}


def test_table_query_counts_reads_whole_texts_once_per_statement(spark):
    from custodian.operators import insights
    start = ago(2)
    # Made-up statements for this test; the last name sits past a long padding.
    history = spark.createDataFrame([
        ("q1", "u", start, "SELECT * FROM Main.Sales.Orders JOIN main.sales.orders o", "FINISHED"),
        ("q2", "v", start, "insert into main.sales.orders select 1", "FINISHED"),
        ("q3", "v", start, "select * from main.sales.orders", "RUNNING"),
        ("q4", "w", start, " " * 20000 + "from a.b.c", "FINISHED"),
        ("q5", "w", AS_OF - timedelta(days=40), "from a.b.c", "FINISHED"),
        ("q6", "x", start, "select sales.orders.amount from t where ip = '10.0.0.1' or mail = 'a@b.c.example'", "FINISHED")],
        "statement_id string, executed_by string, start_time timestamp, statement_text string, "
        "execution_status string")
    tables = spark.createDataFrame([("main", "sales", "orders"), ("a", "b", "c"), ("a", "b", "unused")],
                                   "table_catalog string, table_schema string, table_name string")
    got = {r.table_full_name: (r.statements, r.users)
           for r in insights.table_query_counts(history, tables, AS_OF).collect()}
    assert got == {"main.sales.orders": (2, 2), "a.b.c": (1, 1)}
