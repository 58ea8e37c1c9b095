"""Sales, marketing and finance marts.

Fact tables are aggregated to one row per join key before they meet their
dimension, so the join never carries individual orders, leads or
transactions, and a customer or campaign with a very large share of the
facts costs one partial aggregate per partition instead of a hot join key.
Dimension rows that repeat exactly multiply the facts they match, as a
plain join followed by grouping would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_summary(orders: DataFrame) -> DataFrame:
    """Monthly order counts, revenue and status counts per region and product category.

    Every order counts, whatever its status or sign; NULL keys group together.
    """
    return (orders
            .groupBy("region",
                     F.date_trunc("MONTH", F.col("order_date")).alias("month"),
                     "product_category")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("amount").alias("total_revenue"),
                 F.avg("amount").alias("avg_order_value"),
                 F.count_if(F.col("status") == "completed").alias("completed_orders"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled_orders")))


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime order count, value and first and last order date for every customer.

    Customers without orders get 0, 0, NULL, NULL. Orders whose customer is
    unknown are ignored. The region is the customer's.
    """
    per_customer = (orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.sum("amount").alias("value"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    groups = (customers.groupBy("customer_id", "name", "segment", "region")
              .agg(F.count(F.lit(1)).alias("copies")))
    value_type = orders.schema["amount"].dataType
    lifetime = F.coalesce(F.col("copies") * F.col("value"), F.lit(0))
    if hasattr(value_type, "precision"):
        lifetime = lifetime.cast(f"decimal({min(38, value_type.precision + 10)},{value_type.scale})")
    return (groups.join(per_customer, "customer_id", "left")
            .select("customer_id", "name", "segment", "region",
                    (F.col("copies") * F.coalesce(F.col("n_orders"), F.lit(0))).alias("total_orders"),
                    lifetime.alias("lifetime_value"),
                    "first_order_date", "last_order_date"))


def campaign_roi(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads, qualified leads and cost per lead for every campaign.

    ``campaigns`` has campaign_id, campaign_name, channel and spend; ``leads``
    has campaign_id and stage. Cost per lead is spend / leads rounded half-up
    to cents, NULL for a campaign without leads. No return on spend is
    computed.
    """
    per_campaign = (leads.filter(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("n_leads"),
                         F.count_if(F.col("stage") == "Qualified").alias("n_qualified")))
    groups = (campaigns.groupBy("campaign_id", "campaign_name", "channel", "spend")
              .agg(F.count(F.lit(1)).alias("copies")))
    total = F.col("copies") * F.coalesce(F.col("n_leads"), F.lit(0))
    return (groups.join(per_campaign, "campaign_id", "left")
            .withColumn("total_leads", total)
            .select("campaign_id", "campaign_name", "channel", "spend", "total_leads",
                    (F.col("copies") * F.coalesce(F.col("n_qualified"), F.lit(0)))
                    .alias("qualified_leads"),
                    F.round(F.try_divide(F.col("spend"), F.col("total_leads")), 2)
                    .alias("cost_per_lead")))


def fiscal_year(txn_date: F.Column) -> F.Column:
    """'FY2024' for dates in 2024, 'FY2025' for any other date, NULL included."""
    return F.when(F.year(txn_date) == 2024, "FY2024").otherwise("FY2025")


def budget_variance(budgets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each budget against the absolute debit spend of its category and fiscal year.

    Actuals are summed per (category, fiscal year) before the join, so the
    join sees a handful of rows per department. ``spent`` takes no part in
    the variance; a zero budget has NULL utilisation.
    """
    actuals = (transactions.filter(F.col("type") == "debit")
               .groupBy(F.col("category").alias("department"),
                        fiscal_year(F.col("txn_date")).alias("fiscal_year"))
               .agg(F.sum(F.abs(F.col("amount"))).alias("actual")))
    actual_spend = F.coalesce(F.col("actual"), F.lit(0))
    return (budgets.join(actuals, ["department", "fiscal_year"], "left")
            .select("department", "fiscal_year",
                    F.col("allocated").alias("budget_allocated"),
                    F.col("spent").alias("budget_spent"),
                    actual_spend.alias("actual_spend"),
                    (F.col("allocated") - actual_spend).alias("variance"),
                    F.round(F.try_divide(actual_spend, F.col("allocated")) * 100, 1)
                    .alias("utilization_pct")))
