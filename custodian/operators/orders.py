"""Orders that can be trusted: standard spellings, one row per order, and reasons for what fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPELLINGS = {
    "region": ("US-West", "US-East", "EMEA", "APAC", "LATAM"),
    "status": ("completed", "pending", "cancelled"),
    "product_category": ("Platform License", "Professional Services", "Training"),
}


def standard_spelling(column: str) -> Column:
    """The standard spelling of a value that differs only in case and surrounding blanks; others stay."""
    plain = F.lower(F.trim(column))
    return F.coalesce(*[F.when(plain == known.lower(), F.lit(known)) for known in SPELLINGS[column]], F.col(column))


def checked_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders in standard spelling, with the names of their failing columns in ``problems``, or null.

    An order id fails if other rows claim it, too; a customer if there is none of
    that id; dates and amounts if missing; and the three listed columns if they
    hold no standard value.
    """
    rows = orders.withColumns({c: standard_spelling(c) for c in SPELLINGS}).distinct()
    claimed = rows.groupBy("order_id").agg((F.count(F.lit(1)) > 1).alias("claimed_twice"))
    known = customers.select("customer_id").filter("customer_id IS NOT NULL").distinct().withColumn("known", F.lit(True))
    fails = {"order_id": F.col("order_id").isNull() | F.col("claimed_twice"), "customer_id": F.col("known").isNull(),
             "order_date": F.col("order_date").isNull(), "amount": F.col("amount").isNull(),
             **{c: ~F.coalesce(F.col(c).isin(*values), F.lit(False)) for c, values in SPELLINGS.items()}}
    named = F.concat_ws(",", *[F.when(failing, F.lit(c)) for c, failing in fails.items()])
    return (rows.join(claimed, "order_id", "left").join(known, "customer_id", "left")
            .select(*orders.columns, F.when(named != "", named).alias("problems")))
