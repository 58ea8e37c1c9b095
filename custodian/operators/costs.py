"""What usage costs at list prices, and whose statements caused it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICED = ["usage_date", "sku_name", "usage_unit"]
HOUR = 3_600_000_000
"""Microseconds of the time slots in which records meet statements."""


def list_prices(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """The list price of every distinct day, SKU and unit of ``usage`` that has one.

    A price holds from its first day up to, not including, ``valid_to``. Of several
    valid prices the one that began last counts.
    """
    day = F.col("usage_date")
    return (usage.select(*PRICED).distinct()
            .join(prices.distinct(), ["sku_name", "usage_unit"])
            .filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
            .groupBy(*PRICED)
            .agg(F.max(F.struct("valid_from", "price")).alias("latest"))
            .select(*PRICED, F.col("latest.price").alias("list_price")))


def consumption_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily quantity and list-price cost per SKU, unit and originating product.

    Usage without a valid price keeps its row, with neither price nor cost.
    """
    totals = (usage.groupBy(*PRICED, "billing_origin_product")
              .agg(F.sum("usage_quantity").alias("total_quantity")))
    # 27 and 10 digits multiply to 38 exactly; one more would round the cost.
    cost = F.col("total_quantity").cast("decimal(27,6)") * F.col("list_price")
    return (totals.join(list_prices(totals, prices), PRICED, "left")
            .select(*PRICED, "billing_origin_product", "total_quantity", "list_price", cost.alias("list_cost")))


def _hours(start: str, end: str) -> F.Column:
    """The hours that the time from ``start`` up to ``end`` touches."""
    first, last = F.floor(F.col(start) / HOUR), F.floor((F.col(end) - 1) / HOUR)
    return F.explode(F.sequence(first, last))


def warehouse_chargeback(usage: DataFrame, prices: DataFrame, history: DataFrame) -> DataFrame:
    """Daily list-price cost of SQL warehouses per user, by share of running time.

    Each billing record's cost is divided among the statements that ran on its
    warehouse between its start and end, in proportion to their time within it. Records
    without a running statement are charged to no user (NULL).

    Records and statements meet hour by hour: a join on equal keys, in which a busy
    warehouse is split over its hours. A statement's parts in several hours add up.
    """
    warehouse = F.col("usage_metadata.warehouse_id")
    records = usage.filter(warehouse.isNotNull()).withColumn("warehouse_id", warehouse)
    span = ["warehouse_id", "begins", "ends"]
    cost = F.col("usage_quantity") * F.col("list_price")
    costs = (records.join(list_prices(records, prices).filter("list_price IS NOT NULL"), PRICED)
             .groupBy("usage_date", "warehouse_id", F.unix_micros("usage_start_time").alias("begins"),
                      F.unix_micros("usage_end_time").alias("ends"))
             .agg(F.sum(cost).cast("double").alias("cost")))
    spans = costs.select(*span).distinct().filter("begins < ends").withColumn("hour", _hours("begins", "ends"))
    running = (history.filter(F.col("warehouse_id").isNotNull() & (F.col("start_time") < F.col("end_time")))
               .select("warehouse_id", F.col("executed_by").alias("user_name"),
                       F.unix_micros("start_time").alias("started"), F.unix_micros("end_time").alias("ended"))
               .withColumn("hour", _hours("started", "ended")))
    within = (F.least("ended", "ends", (F.col("hour") + 1) * HOUR)
              - F.greatest("started", "begins", F.col("hour") * HOUR))
    times = (spans.join(running, ["warehouse_id", "hour"])
             .withColumn("micros", within).filter("micros > 0")
             .groupBy(*span, "user_name").agg(F.sum("micros").alias("micros"))
             .withColumn("share", F.col("micros") / F.sum("micros").over(Window.partitionBy(*span))))
    return (costs.join(times, span, "left")
            .groupBy("usage_date", "user_name")
            .agg(F.sum(F.col("cost") * F.coalesce("share", F.lit(1.0))).alias("list_cost")))
