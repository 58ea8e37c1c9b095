"""Catalog record maintenance jobs.

Each job reads the current records, applies the changes derived from the
other inputs and writes the new records to a new location: the records
being read are never overwritten. The written table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.operators import catalog
from custodian.plans.dashboard import REPORT_CLOCK
from custodian.session import fresh_dir, use_utc
from custodian.sources.store import TableStore
from custodian.sources.tables import read_table


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, purpose))
    store.replace(df, purpose)
    return store.read(purpose).select(*df.columns)


def register_schemas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register every schema that tables use but the schema registry lacks."""
    use_utc(spark)
    tables = read_table(spark, base_dir, "table_registry")
    requested = tables.selectExpr("table_catalog AS catalog_name", "table_schema AS schema_name")
    result = catalog.register_schemas(read_table(spark, base_dir, "schema_registry"), requested,
                                      REPORT_CLOCK)
    return _written(spark, result, "schema_registry")


def set_schema_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert business_owner tags from the owners recorded in the schema registry."""
    updates = catalog.owner_tag_updates(read_table(spark, base_dir, "schema_registry"))
    result = catalog.set_schema_tags(read_table(spark, base_dir, "schema_tag_log"), updates)
    return _written(spark, result, "schema_tag_log")


def apply_grants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record the USE SCHEMA grant that every reader of a schema needs."""
    grants = read_table(spark, base_dir, "schema_grants")
    result = catalog.apply_grants(grants, catalog.use_schema_requests(grants))
    return _written(spark, result, "schema_grants")


def table_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest write time, writer and type of every table the lineage log shows written."""
    use_utc(spark)
    return catalog.table_inventory(read_table(spark, base_dir, "lineage_log"))

