"""Prices, chargeback and user activity against plain Python versions over small made-up rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from compare import row_bag
from custodian.operators import costs, insights

START = datetime(2026, 11, 3, tzinfo=timezone.utc)
DAYS = [date(2026, 11, d) for d in range(3, 7)]
# SKU, unit, price, first day, first day no longer covered: a promotion inside a longer price, an empty period, a late start.
PRICES = [("sql", "DBU", Decimal("0.7"), DAYS[0], None), ("sql", "DBU", Decimal("0.5"), DAYS[1], DAYS[2]),
          ("sql", "DBU", Decimal("9"), DAYS[2], DAYS[2]), ("sql", "DBU", Decimal("0.7"), DAYS[0], None),
          ("jobs", "DBU", Decimal("0.2"), DAYS[2], None), ("sql", "GB", Decimal("3"), DAYS[0], DAYS[3])]


def plain_price(day, sku, unit):
    valid = [(first, price) for s, u, price, first, end in PRICES
             if (s, u) == (sku, unit) and first <= day and (end is None or day < end)]
    return max(valid)[1] if valid else None


@pytest.fixture(scope="module")
def usage():
    pick = random.Random(3)
    rows = []
    for _ in range(80):
        begins = START + timedelta(hours=pick.randrange(90))
        rows.append((begins.date(), begins, begins + timedelta(hours=pick.choice([0, 1, 1, 3])), pick.choice(["sql", "jobs"]),
                     pick.choice(["DBU", "DBU", "GB"]), Decimal(pick.randint(-50, 400)) / 8, pick.choice(["SQL", "JOBS", None]),
                     (pick.choice(["w1", "w2", None]),)))
    return rows


@pytest.fixture(scope="module")
def tables(spark, usage):
    return (spark.createDataFrame(usage, "usage_date date, usage_start_time timestamp, usage_end_time timestamp, sku_name string, "
                                         "usage_unit string, usage_quantity decimal(18,6), billing_origin_product string, "
                                         "usage_metadata struct<warehouse_id: string>"),
            spark.createDataFrame(PRICES, "sku_name string, usage_unit string, price decimal(10,6), valid_from date, valid_to date"))


def test_consumption_cost_takes_the_price_of_the_day(tables, usage):
    totals = defaultdict(Decimal)
    for day, _, _, sku, unit, quantity, product, _ in usage:
        totals[day, sku, unit, product] += quantity
    want = []
    for key, total in totals.items():
        price = plain_price(*key[:3])
        want.append((*key, total, price, None if price is None else total * price))
    assert {w[5] for w in want} >= {None, Decimal("0.5"), Decimal("0.7"), Decimal("0.2")}
    assert row_bag(costs.consumption_cost(*tables).collect()) == row_bag(want)


def test_chargeback_divides_costs_by_running_time(spark, tables, usage):
    pick = random.Random(4)
    ran = []
    for _ in range(60):
        begins = START + timedelta(minutes=pick.randrange(90 * 60))
        ran.append((pick.choice(["w1", "w1", "w2", None]), pick.choice("abc"), begins,
                    pick.choice([None, begins, begins + timedelta(minutes=pick.randint(1, 200))])))
    want = defaultdict(float)
    for day, begins, ends, sku, unit, quantity, _, (warehouse,) in usage:
        price = plain_price(day, sku, unit)
        if warehouse is None or price is None:
            continue
        held = defaultdict(float)
        for place, user, started, ended in ran:
            if place == warehouse and ended and min(ended, ends) > max(started, begins):
                held[user] += (min(ended, ends) - max(started, begins)).total_seconds()
        for user, seconds in (held or {None: 1.0}).items():
            want[day, user] += float(quantity * price) * seconds / (sum(held.values()) or 1.0)
    history = spark.createDataFrame(ran, "warehouse_id string, executed_by string, start_time timestamp, end_time timestamp")
    found = {(r.usage_date, r.user_name): r.list_cost for r in costs.warehouse_chargeback(*tables, history).collect()}
    assert len({user for _, user in want}) == 4
    assert found == pytest.approx(dict(want))


def test_user_activity_counts_both_logs(spark):
    events = [("a", "t1"), ("a", "t1"), ("a", None), ("A", "t2"), (None, "t3")]
    queries = [("a", 2), ("a", 3), ("b", 4), (None, 9)]
    found = insights.user_activity_summary(spark.createDataFrame(events, "user_email string, object_accessed string"),
                                           spark.createDataFrame(queries, "user_name string, query_count long"))
    assert row_bag(found.collect()) == row_bag([("a", 3, 1, 5), ("A", 1, 1, 0), ("b", 0, 0, 4)])
