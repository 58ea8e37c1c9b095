"""Load of SQL warehouses, and the usage to expect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
"""Microseconds."""


def warehouse_load(queries: DataFrame) -> DataFrame:
    """Per warehouse and day: most statements running at once, since when, and seconds with any running.

    A statement runs from its start up to, but not including, its end, on every
    UTC day that this touches. Statements without an end after their start are
    left out.

    Starts and ends are swept in order, hour by hour: the number running when an
    hour begins follows from the totals of the hours before it, so a busy
    warehouse is dealt out by hour.
    """
    day = lambda t: F.to_date(t)
    last = F.timestamp_micros(F.unix_micros("end_time") - 1)
    pieces = (queries.filter("warehouse_id IS NOT NULL AND end_time > start_time")
              .select("warehouse_id", "start_time", "end_time",
                      F.explode(F.sequence(day("start_time"), day(last))).alias("load_date"))
              .withColumn("midnight", F.unix_micros(F.col("load_date").cast("timestamp")))
              .select("warehouse_id", "load_date", "midnight",
                      F.greatest(F.unix_micros("start_time") - F.col("midnight"), F.lit(0)).alias("start"),
                      F.least(F.unix_micros("end_time") - F.col("midnight"), F.lit(24 * HOUR)).alias("end")))
    place = ["warehouse_id", "load_date", "midnight"]
    changes = (pieces.select(*place, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")),
                                                       F.struct(F.col("end").alias("at"), F.lit(-1).alias("more")))).alias("c"))
               .select(*place, "c.*").filter(F.col("at") < 24 * HOUR)
               .groupBy(*place, "at").agg(F.sum("more").alias("more"))
               .withColumn("hour", F.floor(F.col("at") / HOUR)))
    earlier = Window.partitionBy("warehouse_id", "load_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (changes.groupBy(*place, "hour").agg(F.sum("more").alias("more"))
             .unionByName(changes.select(*place).distinct().select(
                 *place, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour"), F.lit(0).cast("long").alias("more")))
             .groupBy(*place, "hour").agg(F.sum("more").alias("more")))
    opening = hours.select(*place, (F.col("hour") * HOUR).alias("at"),
                           F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("more"), "hour")
    within = Window.partitionBy("warehouse_id", "load_date", "hour").orderBy("at")
    swept = (changes.unionByName(opening).groupBy(*place, "hour", "at").agg(F.sum("more").alias("more"))
             .select(*place, "at", F.sum("more").over(within).alias("running"),
                     F.coalesce(F.lead("at").over(within), (F.col("hour") + 1) * HOUR).alias("until")))
    busy = F.sum(F.when(F.col("running") > 0, F.col("until") - F.col("at")).otherwise(0))
    return (swept.groupBy(*place)
            .agg(F.max(F.struct("running", (-F.col("at")).alias("early"))).alias("peak"), busy.alias("busy"))
            .select("warehouse_id", "load_date", F.col("peak.running").alias("peak_statements"),
                    F.timestamp_micros(F.col("midnight") - F.col("peak.early")).alias("peak_start"),
                    (F.col("busy").cast("decimal(17,0)") / 1_000_000).cast("decimal(11,6)").alias("busy_secs")))


WEEKS = 6


def consumption_forecast(usage: DataFrame, first_day: date, days: int = 30) -> DataFrame:
    """Usage to expect of every SKU and unit on each of ``days`` days from ``first_day`` on.

    It is the mean of the same weekday over the last ``WEEKS`` weeks, days without
    usage included. Corrections count, and later records play no part.
    """
    history = usage.filter(F.col("usage_date") < F.lit(first_day))
    recent = F.when(F.col("usage_date") >= F.lit(first_day - timedelta(weeks=WEEKS)), F.col("usage_quantity"))
    weekly = history.groupBy("sku_name", "usage_unit").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.weekday("usage_date") == d, recent)), F.lit(0)).cast("double") / WEEKS
                  for d in range(7)]).alias("mean"))
    return (weekly.select("*", F.explode(F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))).alias("usage_date"))
            .select("usage_date", "sku_name", "usage_unit",
                    F.get("mean", F.weekday("usage_date")).alias("forecast_quantity")))
