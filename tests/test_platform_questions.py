"""Load, access, order and lineage questions against plain Python versions over small made-up rows."""

import os
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from compare import row_bag
from custodian.operators import access, capacity
from custodian.operators.orders import checked_orders
from custodian.operators.rebuild import rebuild_order
from custodian.plans import business
from custodian.streaming import alerts

UTC = timezone.utc
START = datetime(2026, 11, 3, 21, tzinfo=UTC)


def spread(pick, n, hours):
    """Times with many ties and exact distances."""
    return [START + timedelta(minutes=pick.choice([0, 1, 15, 60]) * pick.randrange(hours)) for _ in range(n)]


def plain_alerts(denied, count, span):
    for event, user, at in denied:
        held = [t for _, u, t in denied if u == user and at - span <= t <= at]
        if len(held) >= count:
            yield event, user, at, len(held), min(held)


@pytest.mark.parametrize("count,span", [(3, timedelta(hours=24)), (2, timedelta(hours=2)), (5, timedelta(hours=48))])
def test_denial_alerts_count_every_span(spark, count, span):
    pick = random.Random(count)
    denied = [(f"e{i}", pick.choice("aab"), t) for i, t in enumerate(spread(pick, 150, 90))]
    table = spark.createDataFrame([(*d, d[2].date()) for d in denied], "event_id string, user_email string, event_time timestamp, day date")
    found = alerts.denial_alerts(table, count, span).drop("day").collect()
    assert row_bag(found) == row_bag(plain_alerts(denied, count, span))


AUDIT = ("event_id string, event_time timestamp, user_identity struct<email: string>, response struct<status_code: int>, "
         "source_ip_address string")


def test_warehouse_load_equals_a_plain_sweep(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["w1", "w1", "w2", None]), t, pick.choice([None, t, t - timedelta(hours=1), t + timedelta(
        seconds=pick.choice([1, 60, 3600, 90_000, 260_000]), microseconds=pick.choice([0, 7]))]))
            for t in spread(pick, 60, 60)] + [("w3", START, START + timedelta(hours=3)), ("w3", START + timedelta(hours=3), START + timedelta(hours=4))]
    found = capacity.warehouse_load(spark.createDataFrame(rows, "warehouse_id string, start_time timestamp, end_time timestamp")).collect()
    want = []
    for name in {r[0] for r in rows if r[0]}:
        runs = [(a, b) for w, a, b in rows if w == name and b and b > a]
        for n in range(10):
            midnight = datetime(2026, 11, 3, tzinfo=UTC) + timedelta(days=n)
            end = midnight + timedelta(days=1)
            times = sorted({midnight, end, *(t for run in runs for t in run if midnight < t < end)})
            counts = [(sum(a <= t < b for a, b in runs), t, u) for t, u in zip(times, times[1:])]
            peak = max(c for c, _, _ in counts)
            if peak:
                busy = sum((u - t for c, t, u in counts if c), timedelta()) // timedelta(microseconds=1)
                want.append((name, midnight.date(), peak, min(t for c, t, _ in counts if c == peak), Decimal(busy) / 1_000_000))
    assert row_bag(found) == row_bag(want)


def plain_order(edges):
    nodes = {n for e in edges for n in e}
    leads = {n: {n} for n in nodes}
    for _ in nodes:
        for a, b in edges:
            leads[a] |= leads[b]
    circle = {n: sorted(m for m in leads[n] if n in leads[m]) for n in nodes}
    stage = {n: 1 for n in nodes}
    for _ in nodes:
        for a, b in edges:
            if circle[a] != circle[b]:
                for n in circle[b]:
                    stage[n] = max(stage[n], stage[a] + 1)
    return [(n, stage[n], circle[n][0] if len(circle[n]) > 1 else None, len(circle[n])) for n in nodes]


@pytest.mark.parametrize("edges", [
    [("b", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "c"), ("e", "e"), ("x", "x"), ("x", "a"), ("e", "z")],
    [("a", "b"), ("b", "c")],
    [(f"t{a}", f"t{b}") for pick in [random.Random(3)] for a, b in ((pick.randrange(25), pick.randrange(25)) for _ in range(34))]])
def test_rebuild_order_equals_a_plain_search(spark, edges):
    rows = spark.createDataFrame(edges + edges[:2] + [(None, "a"), ("a", None)], "source_table_full_name string, target_table_full_name string")
    assert row_bag(rebuild_order(rows).collect()) == row_bag(plain_order(edges))


def test_effective_access_follows_groups_and_needs_both_privileges(spark):
    members = [("all", "team"), ("Team", "Ann@x"), ("team", "ALL"), ("ops", "bo@x"), ("ops", "bo@x"), (None, "c@x"), ("ops", None)]
    grants = [("c", "s1", "TEAM", "SELECT"), ("c", "s1", "all", "USE SCHEMA"), ("c", "s1", "all", "SELECT"), ("c", "s1", "bo@x", "SELECT"),
              ("c", "s2", "Bo@x", "ALL PRIVILEGES"), ("c", "s2", "ops", "SELECT"), ("c", "s3", "ops", "select"), ("c", "s3", "ops", "USE SCHEMA")]
    found = access.effective_access(
        spark.createDataFrame(grants, "catalog_name string, schema_name string, grantee string, privilege_type string"),
        spark.createDataFrame(members, "group_name string, member_name string")).collect()
    assert row_bag(found) == row_bag([("c", "s1", "ann@x", 2, False), ("c", "s2", "bo@x", 2, True)])


ORDERS = "order_id long, customer_id long, order_date date, amount decimal(12,2), region string, status string, product_category string"


def test_orders_are_respelt_and_failing_columns_named(spark):
    day = date(2026, 1, 2)
    good = (1, 7, day, Decimal("-1.00"), "EMEA", "completed", "Training")
    rows = [good, (1, 7, day, Decimal("-1.00"), " emea", "Completed ", "TRAINING"), (2, 7, day, Decimal(2), "APAC", "refunded", "Training"),
            (3, 8, None, None, None, None, None), (4, 7, day, Decimal(2), "APAC", "pending", "Training"), (4, None, day, Decimal(2), "us-east", "pending", "x")]
    customers = spark.createDataFrame([(7,), (7,), (None,)], "customer_id long")
    found = checked_orders(spark.createDataFrame(rows, ORDERS), customers)
    assert {(r.order_id, r.region, r.problems) for r in found.collect()} == {
        (1, "EMEA", None), (2, "APAC", "status"), (3, None, "customer_id,order_date,amount,region,status,product_category"),
        (4, "APAC", "order_id"), (4, "US-East", "order_id,customer_id,product_category")}
    assert row_bag(checked_orders(found.drop("problems"), customers).collect()) == row_bag(found.collect())


def test_trusted_orders_replace_both_tables(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    first = row_bag(business.trusted_orders_job(spark, folder, scratch_dir).collect())
    assert row_bag(business.trusted_orders_job(spark, folder, scratch_dir).collect()) == first


def test_forecast_repeats_the_mean_week(spark):
    first = date(2026, 12, 1)
    rows = [(first - timedelta(days=n), "s", "DBU", Decimal(n % 7)) for n in range(1, 43)]
    rows += [(first - timedelta(days=1), "s", "DBU", Decimal(6)), (first, "s", "DBU", Decimal(999)), (date(2026, 1, 1), "old", "GB", Decimal(5))]
    usage = spark.createDataFrame(rows, "usage_date date, sku_name string, usage_unit string, usage_quantity decimal(18,6)")
    found = {(r.sku_name, r.usage_date): r.forecast_quantity for r in capacity.consumption_forecast(usage, first, 8).collect()}
    assert len(found) == 16 and all(found["old", first + timedelta(days=n)] == 0 for n in range(8))
    assert [found["s", first + timedelta(days=n)] for n in range(8)] == [0, 6, 5, 4, 3, 2, 1 + 1, 0]


STATEMENTS = {
    "INSERT INTO a.b.t SELECT a.b.c, x FROM a.b.one, A.B.Two z, (SELECT 1 FROM a.b.three JOIN a.b.four USING (id)) q, a.b.five": "one two three four five",
    "with c as (select * from a.b.one where x in (select y from a.b.two)) insert overwrite table a.b.t\nselect * from c": "one two",
    "MERGE INTO a.b.t USING a.b.one AS s ON t.id = s.id WHEN MATCHED THEN UPDATE SET *": "one",
    "CREATE OR REPLACE TABLE a.b.t AS (SELECT 'from a.b.no' , \"from a.b.no\" FROM a.b.t /* from a.b.no */ -- join a.b.no\n)": "t",
    "create table a.b.t (x int)": "",
    "create table if not exists a.b.t using delta as with q as (select 1 from a.b.one) select * from q": "one",
    "insert into b.t select * from a.b.one": "", "insert into a.b.t select * from a.b.c.d, b.one, `a`.b.one": "",
    "DELETE FROM a.b.t WHERE id IN (SELECT id FROM a.b.one)": "", "UPDATE a.b.t SET x = 1": "", "SELECT * FROM a.b.one": "",
    "insert into a.b.t select * from a.b.one where x is distinct from a.b.c union all select * from a.b.one": "one",
}
