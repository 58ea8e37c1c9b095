"""The demo: synthetic business tables, their marts and the catalog records describing them.

``build_demo`` writes seven generated tables, derives four marts from the
written tables, then records the four schemas with comments and owner tags,
the team grants, the lineage edge of every mart and a table inventory. Every
table is replaced on a rerun, so running the demo twice yields the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions.columns import literal_rows, utc_instant
from custodian.operators import catalog, marts
from custodian.operators import generators as gen
from custodian.plans.business import demo_sizes
from custodian.plans.dashboard import REPORT_CLOCK
from custodian.session import fresh_dir, use_utc
from custodian.sources.store import TableStore

# The demo's schemas: name, comment and business owner.
DEMO_SCHEMAS = (
    ("sales_data", "Who bought what, and what it brought in", "nora.lind@shop.example"),
    ("marketing_data", "Campaigns and the interest they raised", "tomas.reyes@shop.example"),
    ("finance_data", "Ledger and yearly plans per department", "ines.okafor@shop.example"),
    ("hr_data", "Staff list", "paul.brandt@shop.example"),
)

# Who works with each schema, and how: every reader also gets USE SCHEMA.
DEMO_READERS = (
    ("sales_data", "SELECT", "reporting"),
    ("sales_data", "SELECT", "support-desk"),
    ("sales_data", "ALL PRIVILEGES", "shop-platform"),
    ("marketing_data", "SELECT", "reporting"),
    ("marketing_data", "SELECT", "growth"),
    ("finance_data", "SELECT", "auditors"),
    ("finance_data", "ALL PRIVILEGES", "controllers"),
    ("hr_data", "ALL PRIVILEGES", "people-office"),
)
DEMO_GRANTS = tuple((schema, privilege, who) for schema, right, who in DEMO_READERS
                    for privilege in (catalog.USE_SCHEMA, right))

GENERATED_TABLES = (
    "sales_data.customers", "sales_data.orders", "marketing_data.campaigns",
    "marketing_data.leads", "finance_data.transactions", "finance_data.budgets",
    "hr_data.employees",
)
# Each mart and the tables it reads.
MART_SOURCES = {
    "sales_data.order_summary": ("sales_data.orders",),
    "sales_data.customer_ltv": ("sales_data.customers", "sales_data.orders"),
    "marketing_data.campaign_roi": ("marketing_data.campaigns", "marketing_data.leads"),
    "finance_data.budget_variance": ("finance_data.budgets", "finance_data.transactions"),
}

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("row_count", T.LongType(), False)])


def _generated(spark: SparkSession, sizes: dict[str, int]) -> dict[str, DataFrame]:
    return {
        "sales_data.customers": gen.gen_customers(spark, sizes["customers"]),
        "sales_data.orders": gen.gen_orders(spark, sizes["orders"], sizes["customers"]),
        "marketing_data.campaigns": gen.gen_campaigns(spark, sizes["campaigns"]),
        "marketing_data.leads": gen.gen_leads(spark, sizes["leads"], sizes["campaigns"]),
        "finance_data.transactions": gen.gen_transactions(spark, sizes["transactions"]),
        "finance_data.budgets": gen.gen_budgets(spark, sizes["budgets"]),
        "hr_data.employees": gen.gen_employees(spark, sizes["employees"]),
    }


def _marts(store: TableStore) -> dict[str, DataFrame]:
    campaigns = store.read("marketing_data.campaigns").withColumnRenamed("name", "campaign_name")
    return {
        "sales_data.order_summary": marts.order_summary(store.read("sales_data.orders")),
        "sales_data.customer_ltv": marts.customer_ltv(store.read("sales_data.customers"),
                                                      store.read("sales_data.orders")),
        "marketing_data.campaign_roi": marts.campaign_roi(campaigns,
                                                          store.read("marketing_data.leads")),
        "finance_data.budget_variance": marts.budget_variance(
            store.read("finance_data.budgets"), store.read("finance_data.transactions")),
    }


def catalog_records(spark: SparkSession, catalog_name: str, clock: datetime,
                    runner: str = "admin") -> dict[str, DataFrame]:
    """Schemas, owner tags, grants, lineage edges and inventory of the demo tables."""
    at = utc_instant(clock)
    schemata = (literal_rows(spark, [(catalog_name, s, c) for s, c, _ in DEMO_SCHEMAS],
                                      "catalog_name string, schema_name string, comment string")
                .withColumn("created", at))
    no_tags = literal_rows(spark, [], "catalog_name string, schema_name string, "
                                        "tag_name string, tag_value string")
    owner_updates = literal_rows(spark, 
        [(catalog_name, s, "business_owner", o) for s, _, o in DEMO_SCHEMAS],
        "catalog_name string, schema_name string, tag_name string, tag_value string")
    no_grants = literal_rows(spark, [], ", ".join(f"{c} string" for c in catalog.GRANT_COLUMNS))
    requests = literal_rows(spark, 
        [(catalog_name, s, g, p) for s, p, g in DEMO_GRANTS],
        "catalog_name string, schema_name string, grantee string, privilege_type string")
    runs = (literal_rows(spark, 
        [([f"{catalog_name}.{s}" for s in sources], f"{catalog_name}.{target}")
         for target, sources in MART_SOURCES.items()],
        "sources array<string>, target_table_full_name string")
        .withColumn("entity_type", F.lit("SQL_QUERY"))
        .withColumn("event_time", at))
    writes = (literal_rows(spark, 
        [(catalog_name,) + tuple(name.split(".")) for name in GENERATED_TABLES + tuple(MART_SOURCES)],
        "target_table_catalog string, target_table_schema string, target_table_name string")
        .withColumn("target_table_full_name",
                    F.concat_ws(".", "target_table_catalog", "target_table_schema",
                                "target_table_name"))
        .withColumn("target_type", F.lit("MANAGED"))
        .withColumn("created_by", F.lit(runner))
        .withColumn("event_time", at))
    return {
        "system.schemata": schemata,
        "system.schema_tags": catalog.set_schema_tags(no_tags, owner_updates),
        "system.schema_privileges": catalog.apply_grants(no_grants, requests, runner),
        "system.table_lineage": catalog.lineage_edges(runs),
        "system.tables": catalog.table_inventory(writes),
    }


def build_demo(spark: SparkSession, store: TableStore, sizes: dict[str, int],
               catalog_name: str = "demo", clock: datetime | None = None) -> DataFrame:
    """Write the demo into ``store`` and return each business table's row count."""
    use_utc(spark)
    clock = clock or datetime.now().astimezone()
    store.replace_all(_generated(spark, sizes))
    store.replace_all({**_marts(store), **catalog_records(spark, catalog_name, clock)})
    counts = store.row_counts(GENERATED_TABLES + tuple(MART_SOURCES))
    return literal_rows(spark, counts, COUNT_SCHEMA)


def demo_setup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the demo sized by the tables in ``base_dir`` and report the written row counts."""
    store = TableStore(spark, fresh_dir(spark, "demo"))
    return build_demo(spark, store, demo_sizes(spark, base_dir), "demo", REPORT_CLOCK)
