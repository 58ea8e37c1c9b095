"""Generators against a pure-Python evaluation of the same formulas."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from custodian.operators import generators as gen

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix(h, word):
    k = (word * 0xCC9E2D51) & MASK
    k = (_rotl(k, 15) * 0x1B873593) & MASK
    h ^= k
    return (_rotl(h, 13) * 5 + 0xE6546B64) & MASK


def murmur3_long(x: int, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86_32) of the 8 little-endian bytes of x."""
    x &= 0xFFFFFFFFFFFFFFFF
    h = _mix(_mix(seed, x & MASK), x >> 32)
    h ^= 8
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def H(i, s, m):
    return abs(murmur3_long(i + s)) % m


def pick(values, i):
    return values[i % len(values)]


def test_hash_reference_values():
    assert murmur3_long(0) == -1670924195
    assert murmur3_long(1) == -1712319331


def expected_customers(n):
    return [(i, f"Customer_{i}", f"customer{i}@example.com", pick(gen.SEGMENTS, i),
             pick(gen.REGIONS, i), date(2023, 1, 1) + timedelta(days=H(i, 0, 730)))
            for i in range(n)]


def expected_orders(n, customers):
    status = lambda i: "completed" if i % 7 <= 4 else ("pending" if i % 7 == 5 else "cancelled")
    return [(i, H(i, 0, customers), date(2024, 1, 1) + timedelta(days=H(i, 1000, 430)),
             50 + H(i, 2000, 9950), pick(gen.REGIONS, i), status(i),
             pick(gen.PRODUCT_CATEGORIES, i)) for i in range(n)]


def expected_campaigns(n):
    out = []
    for i in range(n):
        start = date(2024, 1, 1) + timedelta(days=H(i, 100, 365))
        out.append((i, f"Campaign_{i}", pick(gen.CHANNELS, i), 1000 + H(i, 0, 49000), start,
                    start + timedelta(days=14 + H(i, 200, 60)),
                    "completed" if i % 3 == 0 else "active"))
    return out


def expected_leads(n, campaigns):
    return [(i, H(i, 0, campaigns), f"Lead_{i}", f"lead{i}@prospect.com", H(i, 500, 100),
             pick(gen.LEAD_STAGES, i), date(2024, 1, 1) + timedelta(days=H(i, 600, 430)))
            for i in range(n)]


def expected_transactions(n):
    return [(i, f"ACC-{H(i, 0, 200):04d}", date(2024, 1, 1) + timedelta(days=H(i, 1000, 430)),
             H(i, 2000, 50000) if i % 2 == 0 else -H(i, 3000, 25000),
             pick(gen.TXN_CATEGORIES, i), pick(gen.TXN_TYPES, i)) for i in range(n)]


def expected_budgets(n):
    out = []
    for i in range(n):
        allocated = 100000 + H(i, 0, 900000)
        spent = (Decimal(allocated * (40 + H(i, 100, 55))) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out.append((i, pick(gen.DEPARTMENTS, i), "FY2024" if i < 5 else "FY2025", allocated, spent))
    return out


def expected_employees(n):
    return [(i, f"Employee_{i}", pick(gen.DEPARTMENTS, i), pick(gen.LEVELS, i),
             date(2020, 1, 1) + timedelta(days=H(i, 0, 1800)),
             "inactive" if i % 10 == 0 else "active") for i in range(n)]


CASES = [
    (lambda s: gen.gen_customers(s, 2500), lambda: expected_customers(2500)),
    (lambda s: gen.gen_orders(s, 3000, 700), lambda: expected_orders(3000, 700)),
    (lambda s: gen.gen_campaigns(s, 1200), lambda: expected_campaigns(1200)),
    (lambda s: gen.gen_leads(s, 3000, 97), lambda: expected_leads(3000, 97)),
    (lambda s: gen.gen_transactions(s, 3000), lambda: expected_transactions(3000)),
    (lambda s: gen.gen_budgets(s, 40), lambda: expected_budgets(40)),
    (lambda s: gen.gen_employees(s, 1000), lambda: expected_employees(1000)),
]


@pytest.mark.parametrize("make,expected", CASES)
def test_generator_matches_formulas(spark, make, expected):
    got = sorted(tuple(r) for r in make(spark).collect())
    assert got == expected()


def test_rows_do_not_depend_on_partitioning(spark):
    one = gen.gen_orders(spark, 2000, 300).coalesce(1).collect()
    many = gen.gen_orders(spark, 2000, 300).repartition(13).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_large_ids_do_not_overflow(spark):
    """Ids whose hash is the smallest int must not fail; the absolute value is widened."""
    df = spark.range(2**31, 2**31 + 2000).selectExpr("id")
    from custodian.functions.columns import bounded_hash
    from pyspark.sql import functions as F
    rows = df.select("id", bounded_hash(F.col("id"), 0, 1000).alias("h")).collect()
    assert all(r.h == H(r.id, 0, 1000) for r in rows)


def test_demo_schema_types(spark):
    assert gen.gen_orders(spark, 3).schema.simpleString() == (
        "struct<order_id:bigint,customer_id:int,order_date:date,amount:int,region:string,"
        "status:string,product_category:string>")
    assert gen.gen_budgets(spark, 3).schema["spent"].dataType.simpleString() == "decimal(14,2)"
