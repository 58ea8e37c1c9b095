"""Deterministic synthetic business tables for the demo.

Each generator is a projection of ``spark.range(n)``: no shuffle, and every
value depends only on the row id, so the rows are the same for any number of
partitions or executors. ``H(s, m)`` below is ``|hash(id + s)| mod m``
(see ``bounded_hash``); ``cycle`` picks a list item by ``id mod length``.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.columns import bounded_hash, cycle, date_literal

# Value lists the demo tables draw from, in the order they cycle.
SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Startup")
REGIONS = ("US-West", "US-East", "EMEA", "APAC", "LATAM")
PRODUCT_CATEGORIES = ("Platform License", "Professional Services", "Training")
CHANNELS = ("Email", "Paid Search", "Social Media", "Webinar")
LEAD_STAGES = ("Qualified", "Nurturing", "New")
TXN_CATEGORIES = ("Revenue", "COGS", "OpEx", "CapEx", "Payroll", "Marketing")
TXN_TYPES = ("credit", "debit")
DEPARTMENTS = ("Engineering", "Sales", "Marketing", "Finance", "HR")
LEVELS = ("Senior", "Mid", "Junior")

# Row counts of the original demo.
DEMO_SIZES = {"customers": 500, "orders": 5000, "campaigns": 100, "leads": 2000,
              "transactions": 10000, "budgets": 10, "employees": 300}


def _id() -> F.Column:
    return F.col("id")


# Upper bound on generated rows per partition, so that huge tables get enough tasks and files.
ROWS_PER_PARTITION = 4_000_000


def _ids(spark: SparkSession, n: int) -> DataFrame:
    """Ids 0..n-1 split into at least one partition per ``ROWS_PER_PARTITION`` rows."""
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION), 1)
    return spark.range(0, n, 1, parts)


def _days_after(start: date, offset) -> F.Column:
    return F.date_add(date_literal(start), offset)


def _H(salt: int, modulus: int) -> F.Column:
    return bounded_hash(_id(), salt, modulus)


def gen_customers(spark: SparkSession, n: int = DEMO_SIZES["customers"]) -> DataFrame:
    row_id = _id()
    return _ids(spark, n).select(
        row_id.alias("customer_id"),
        F.concat(F.lit("Customer_"), row_id.cast("string")).alias("name"),
        F.concat(F.lit("customer"), row_id.cast("string"), F.lit("@example.com")).alias("email"),
        cycle(row_id, SEGMENTS).alias("segment"),
        cycle(row_id, REGIONS).alias("region"),
        _days_after(date(2023, 1, 1), _H(0, 730)).alias("created_date"))


def gen_orders(spark: SparkSession, n: int = DEMO_SIZES["orders"],
               customers: int = DEMO_SIZES["customers"]) -> DataFrame:
    row_id = _id()
    weekday = row_id % 7
    return _ids(spark, n).select(
        row_id.alias("order_id"),
        _H(0, customers).alias("customer_id"),
        _days_after(date(2024, 1, 1), _H(1000, 430)).alias("order_date"),
        (F.lit(50) + _H(2000, 9950)).alias("amount"),
        cycle(row_id, REGIONS).alias("region"),
        F.when(weekday <= 4, "completed").when(weekday == 5, "pending")
        .otherwise("cancelled").alias("status"),
        cycle(row_id, PRODUCT_CATEGORIES).alias("product_category"))


def gen_campaigns(spark: SparkSession, n: int = DEMO_SIZES["campaigns"]) -> DataFrame:
    row_id = _id()
    start_offset = _H(100, 365)
    return _ids(spark, n).select(
        row_id.alias("campaign_id"),
        F.concat(F.lit("Campaign_"), row_id.cast("string")).alias("name"),
        cycle(row_id, CHANNELS).alias("channel"),
        (F.lit(1000) + _H(0, 49000)).alias("spend"),
        _days_after(date(2024, 1, 1), start_offset).alias("start_date"),
        _days_after(date(2024, 1, 1), start_offset + 14 + _H(200, 60)).alias("end_date"),
        F.when(row_id % 3 == 0, "completed").otherwise("active").alias("status"))


def gen_leads(spark: SparkSession, n: int = DEMO_SIZES["leads"],
              campaigns: int = DEMO_SIZES["campaigns"]) -> DataFrame:
    row_id = _id()
    return _ids(spark, n).select(
        row_id.alias("lead_id"),
        _H(0, campaigns).alias("campaign_id"),
        F.concat(F.lit("Lead_"), row_id.cast("string")).alias("name"),
        F.concat(F.lit("lead"), row_id.cast("string"), F.lit("@prospect.com")).alias("email"),
        _H(500, 100).alias("score"),
        cycle(row_id, LEAD_STAGES).alias("stage"),
        _days_after(date(2024, 1, 1), _H(600, 430)).alias("created_date"))


def gen_transactions(spark: SparkSession, n: int = DEMO_SIZES["transactions"]) -> DataFrame:
    row_id = _id()
    even = row_id % 2 == 0
    return _ids(spark, n).select(
        row_id.alias("txn_id"),
        F.concat(F.lit("ACC-"), F.lpad(_H(0, 200).cast("string"), 4, "0")).alias("account_id"),
        _days_after(date(2024, 1, 1), _H(1000, 430)).alias("txn_date"),
        F.when(even, _H(2000, 50000)).otherwise(-_H(3000, 25000)).alias("amount"),
        cycle(row_id, TXN_CATEGORIES).alias("category"),
        cycle(row_id, TXN_TYPES).alias("type"))


def gen_budgets(spark: SparkSession, n: int = DEMO_SIZES["budgets"]) -> DataFrame:
    """Department budgets; ``spent`` is allocated x (40 + H(100, 55)) / 100, exact, half-up to cents."""
    row_id = _id()
    allocated = F.lit(100000) + _H(0, 900000)
    share = F.lit(40) + _H(100, 55)
    spent = ((allocated.cast("bigint") * share).cast("decimal(20,0)") / F.lit(Decimal(100)))
    return _ids(spark, n).select(
        row_id.alias("budget_id"),
        cycle(row_id, DEPARTMENTS).alias("department"),
        F.when(row_id < 5, "FY2024").otherwise("FY2025").alias("fiscal_year"),
        allocated.alias("allocated"),
        F.round(spent, 2).cast("decimal(14,2)").alias("spent"))


def gen_employees(spark: SparkSession, n: int = DEMO_SIZES["employees"]) -> DataFrame:
    row_id = _id()
    return _ids(spark, n).select(
        row_id.alias("employee_id"),
        F.concat(F.lit("Employee_"), row_id.cast("string")).alias("name"),
        cycle(row_id, DEPARTMENTS).alias("department"),
        cycle(row_id, LEVELS).alias("level"),
        _days_after(date(2020, 1, 1), _H(0, 1800)).alias("hire_date"),
        F.when(row_id % 10 == 0, "inactive").otherwise("active").alias("status"))
