"""Business marts, demo generators and table replacement as runnable jobs.

The marts read the CRM, order and finance tables; the generators produce
demo tables whose sizes follow the row counts of given tables, so the demo
grows with the data it stands beside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.operators import generators as gen
from custodian.operators import marts
from custodian.operators.orders import checked_orders
from custodian.session import fresh_dir, use_utc
from custodian.sources.store import TableStore
from custodian.sources.tables import read_table


def written_mart(spark: SparkSession, mart: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a mart as table ``name`` of the store ``target``, replacing earlier contents, and read it back.

    Without a target the table goes to a new folder under the shared folder.
    """
    store = TableStore(spark, target or fresh_dir(spark, "marts"))
    store.replace(mart, name)
    return store.read(name)


def order_summary_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Monthly order counts, revenue and status counts per region and category, written as a table."""
    use_utc(spark)
    return written_mart(spark, marts.order_summary(read_table(spark, base_dir, "order_book")),
                        "order_summary", target)


def customer_ltv_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Lifetime orders and value for every CRM customer, with orders or without, written as a table."""
    use_utc(spark)
    mart = marts.customer_ltv(read_table(spark, base_dir, "customer_accounts"),
                              read_table(spark, base_dir, "order_book"))
    return written_mart(spark, mart, "customer_ltv", target)


def budget_variance_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Each budget against actual debit spend of its category and fiscal year, written as a table."""
    use_utc(spark)
    mart = marts.budget_variance(read_table(spark, base_dir, "budget_plan"),
                                 read_table(spark, base_dir, "ledger_entries"))
    return written_mart(spark, mart, "budget_variance", target)


def replace_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the order summary twice under one name and read back the single copy."""
    use_utc(spark)
    store = TableStore(spark, fresh_dir(spark, "replace-table"))
    summary = marts.order_summary(read_table(spark, base_dir, "order_book"))
    store.replace(summary, "order_summary")
    store.replace(summary, "order_summary")
    return store.read("order_summary")


# Demo generators sized by the row counts of given tables -------------------------

def rows(spark: SparkSession, base_dir: str, name: str) -> int:
    """Row count of a table; Parquet answers it from file footers."""
    return read_table(spark, base_dir, name).count()


def demo_sizes(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Demo table sizes following the tables beside them.

    customers follow ``customer``, orders ``orders``, campaigns ``part``,
    leads and transactions ``lineitem``, budgets twice ``region`` and
    employees ``supplier``.
    """
    names = ("customer", "orders", "part", "lineitem", "region", "supplier")
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        n = dict(zip(names, pool.map(lambda t: rows(spark, base_dir, t), names)))
    return {"customers": n["customer"], "orders": n["orders"], "campaigns": n["part"],
            "leads": n["lineitem"], "transactions": n["lineitem"], "budgets": 2 * n["region"],
            "employees": n["supplier"]}


def gen_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo customers, as many as the customer table has rows."""
    return gen.gen_customers(spark, rows(spark, base_dir, "customer"))


def gen_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo orders, as many as the orders table has rows, placed by the demo customers."""
    return gen.gen_orders(spark, rows(spark, base_dir, "orders"), rows(spark, base_dir, "customer"))


def gen_campaigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo marketing campaigns, as many as the part table has rows."""
    return gen.gen_campaigns(spark, rows(spark, base_dir, "part"))


def gen_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo leads, as many as the lineitem table has rows, attributed to the demo campaigns."""
    return gen.gen_leads(spark, rows(spark, base_dir, "lineitem"), rows(spark, base_dir, "part"))


def gen_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo finance transactions, as many as the lineitem table has rows."""
    return gen.gen_transactions(spark, rows(spark, base_dir, "lineitem"))


def gen_budgets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo department budgets, twice as many as the region table has rows."""
    return gen.gen_budgets(spark, 2 * rows(spark, base_dir, "region"))


def gen_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo employees, as many as the supplier table has rows."""
    return gen.gen_employees(spark, rows(spark, base_dir, "supplier"))


def trusted_orders_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write raw orders without problems as ``orders.trusted`` and the others as ``orders.quarantine``; return both.

    Both tables are replaced together, so a rerun leaves no earlier row behind.
    """
    store = TableStore(spark, target or fresh_dir(spark, "trusted-orders"))
    checked = checked_orders(read_table(spark, base_dir, "order_book"), read_table(spark, base_dir, "customer_accounts"))
    store.replace_all({"orders.trusted": checked.filter("problems IS NULL").drop("problems"),
                       "orders.quarantine": checked.filter("problems IS NOT NULL")})
    return (store.read("orders.trusted").withColumn("problems", F.lit(None).cast("string"))
            .unionByName(store.read("orders.quarantine")))
