"""Alerts on users who are denied access repeatedly within a short time, from the audit log as a stream.

Denials are stored by day, each event once. A micro-batch recomputes the alerts
of the days whose spans its denials fall into, so events may arrive at any time
and in any split.

A denial's span is counted without gathering a user's history: time is cut into
slices, whole slices are counted by their totals, and only the slices at both
ends of the span are looked at event by event. So a user with a third of all
denials is dealt out by slice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodian.operators import ingest
from custodian.streaming.logs import replace_partitions, run_stream, user_events

SLICES = 24
"""Slices that a span is cut into."""
HOUR = timedelta(hours=1)


def denials(audit: DataFrame) -> DataFrame:
    """(event_id, user_email, event_time, day) of denied requests that name a user."""
    return user_events(audit).filter("denied").select("event_id", "user_email", "event_time", "day")


def denial_alerts(denied: DataFrame, count: int = 3, span: timedelta = 24 * HOUR) -> DataFrame:
    """Denials with at least ``count`` of the same user in the ``span`` up to them, both ends included.

    ``denied`` holds each event once. ``denials`` and ``first_denial`` describe the span.
    """
    step = span // SLICES // timedelta(microseconds=1)
    whole = step * SLICES
    at = F.unix_micros("event_time")
    # Every denial enters the count at its time and leaves it after one span.
    enters = denied.select("user_email", at.alias("at"), F.floor(at / step).alias("slice"), "event_id", "day",
                           F.lit(None).cast("long").alias("entered"))
    leaves = enters.select("user_email", (F.col("at") + whole).alias("at"), (F.col("slice") + SLICES).alias("slice"),
                           F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("date").alias("day"),
                           F.col("at").alias("entered"))
    totals = enters.groupBy("user_email", "slice").agg(F.count(F.lit(1)).alias("held"), F.min("at").alias("first"))
    user = Window.partitionBy("user_email").orderBy("slice")
    # What a slice finds in the count at its start, and the first denial of the slices that lie within all its spans.
    opening = (totals.select("user_email", "slice", "held", "first", F.lit(True).alias("own"))
               .withColumn("before", F.coalesce(F.sum("held").over(user.rangeBetween(-SLICES, -1)), F.lit(0)))
               .withColumn("since", F.min("first").over(user.rangeBetween(1 - SLICES, 0)))
               .select("user_email", "slice", "before", "since"))
    order = Window.partitionBy("user_email", "slice").orderBy("at")
    arrived = F.count("event_id").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.count("entered").over(order.rangeBetween(Window.unboundedPreceding, -1))
    oldest = F.min("entered").over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (enters.unionByName(leaves)
            .select("*", arrived.alias("arrived"), left.alias("left"), oldest.alias("oldest"))
            .filter("event_id IS NOT NULL").join(opening, ["user_email", "slice"])
            .withColumn("denials", F.col("before") + F.col("arrived") - F.col("left"))
            .filter(F.col("denials") >= count)
            .select("event_id", "user_email", F.timestamp_micros("at").alias("event_time"), "denials",
                    F.timestamp_micros(F.least("oldest", "since")).alias("first_denial"), "day"))


def maintain_denial_alerts(spark: SparkSession, stream: DataFrame, store: str, result: str, checkpoint: str,
                           count: int = 3, span: timedelta = 24 * HOUR, once: bool = True) -> StreamingQuery:
    """Keep the alerts in ``result``, partitioned by day, as audit events arrive.

    A new denial can raise or change alerts of its own day and of those that a
    span beginning there reaches; their denials, and those a span earlier, are
    read again. More denials never take an alert back.
    """
    reach = range(-(-span // timedelta(days=1)) + 1)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = denials(batch)
        ingest.merge_new_rows(spark, new, store, "event_id", "day")
        touched = [r.day for r in new.select("day").distinct().collect()]
        if not touched:
            return
        changed = {day + timedelta(days=n) for day in touched for n in reach}
        read = changed | {day - timedelta(days=n) for day in changed for n in reach}
        stored = spark.read.schema(new.schema).parquet(store).filter(F.col("day").isin(list(read)))
        replace_partitions(denial_alerts(stored, count, span).filter(F.col("day").isin(list(changed))), result, "day")

    return run_stream(stream.writeStream.foreachBatch(update), checkpoint, once)
