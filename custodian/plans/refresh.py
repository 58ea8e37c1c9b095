"""Materialise the governance datasets and the dashboard's report tables.

``governance_refresh`` validates the inputs, computes the seven datasets with
one catalog and clock and writes each as a table. ``widget_refresh`` reads
those tables and writes the 23 report tables. Both replace earlier output of
the same names and return one row count per written table. ``platform_refresh``
writes the uncapped datasets for several catalogs at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions.columns import date_literal, literal_rows, midnight_utc, window_start
from custodian.operators import governance as gov
from custodian.plans.dashboard import (
    BUNDLED_SETTINGS,
    DATASET_NAMES,
    Datasets,
    GovernanceInputs,
    ReportSettings,
    widgets,
)
from custodian.session import fresh_dir, use_utc
from custodian.sources.store import TableStore
from custodian.sources.tables import GOVERNANCE_INPUTS, require_columns


def _counts(spark: SparkSession, label: str, store: TableStore, names) -> DataFrame:
    schema = T.StructType([T.StructField(label, T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return literal_rows(spark, store.row_counts(names), schema)


def governance_refresh(spark: SparkSession, inputs: GovernanceInputs, settings: ReportSettings,
                       store: TableStore) -> DataFrame:
    """Write the seven datasets into ``store``; one (dataset, row_count) row each."""
    use_utc(spark)
    require_columns({n: getattr(inputs, n) for n in GOVERNANCE_INPUTS})
    ds = Datasets(inputs, settings)
    store.replace_all(ds.as_dict())
    return _counts(spark, "dataset", store, DATASET_NAMES)


def widget_refresh(spark: SparkSession, datasets: TableStore, store: TableStore) -> DataFrame:
    """Write the 23 report tables computed from datasets written by ``governance_refresh``."""
    use_utc(spark)
    tables = widgets({name: datasets.read(name) for name in DATASET_NAMES})
    store.replace_all(tables)
    return _counts(spark, "widget", store, list(tables))


def governance_refresh_job(spark: SparkSession, base_dir: str, target: str | None = None,
                           settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Validate the inputs in ``base_dir``, write the seven datasets and report their sizes."""
    inputs = GovernanceInputs.load(spark, base_dir)
    store = TableStore(spark, target or fresh_dir(spark, "governance"))
    return governance_refresh(spark, inputs, settings, store)


def widget_refresh_job(spark: SparkSession, base_dir: str, target: str | None = None,
                       settings: ReportSettings = BUNDLED_SETTINGS) -> DataFrame:
    """Write the datasets, then the 23 report tables, and report the report tables' sizes."""
    inputs = GovernanceInputs.load(spark, base_dir)
    root = TableStore(spark, target or fresh_dir(spark, "dashboard"))
    datasets = root.within("datasets")
    governance_refresh(spark, inputs, settings, datasets)
    return widget_refresh(spark, datasets, root.within("widgets"))


PLATFORM_SETTINGS = ReportSettings(as_of=datetime(2026, 11, 30, 18, tzinfo=timezone.utc), audit_cap=None,
                                   lineage_cap=None)
PLATFORM_SCHEMA = "governance_platform"


def catalog_suffix(catalog: str) -> str:
    """The ending of a catalog's table names; names that a table cannot carry get a digest to stay apart."""
    plain = re.sub("[^a-z0-9_]", "_", catalog.lower())
    return plain if plain == catalog else f"{plain}_{hashlib.sha256(catalog.encode()).hexdigest()[:8]}"


def by_catalog(log: DataFrame, touches: Callable[[str], Column], catalogs: Sequence[str]) -> dict[str, DataFrame]:
    """The rows of a log that touch each catalog, from one scan of it.

    They are written once to the shared folder, in a part of their own for each
    catalog; a row that touches several is in each of their parts.
    """
    path = fresh_dir(log.sparkSession, "platform-logs")
    touched = F.array_compact(F.array(*[F.when(touches(c), F.lit(i)) for i, c in enumerate(catalogs)]).cast("array<int>"))
    log.select("*", F.explode(touched).alias("catalog_part")).write.partitionBy("catalog_part").parquet(path)
    parts = log.sparkSession.read.schema(T.StructType([*log.schema, T.StructField("catalog_part", T.IntegerType())])).parquet(path)
    return {c: parts.filter(F.col("catalog_part") == i).drop("catalog_part") for i, c in enumerate(catalogs)}


def platform_refresh(spark: SparkSession, inputs: GovernanceInputs, settings: ReportSettings,
                     catalogs: Sequence[str], store: TableStore) -> DataFrame:
    """Write the datasets of the whole platform once and those of each catalog; one row per table.

    Tables of one catalog are named ``<dataset>_<catalog>``.
    """
    use_utc(spark)
    require_columns({n: getattr(inputs, n) for n in GOVERNANCE_INPUTS})
    shared = Datasets(inputs, settings)
    tables = {(None, name): getattr(shared, name) for name in
              ("owned_schemas", "schema_permissions", "table_freshness", "audit_trail_full", "consumption")}
    start, literal = window_start(settings.as_of, settings.days), settings.literal_catalog
    source, written = F.col("source_table_full_name"), F.col("target_table_full_name")
    recent = inputs.lineage_log.filter(F.col("event_date") >= date_literal(start)).select(*gov.LINEAGE_COLUMNS, "event_date")
    lineage = by_catalog(recent, lambda c: gov.catalog_match(source, c, literal) | gov.catalog_match(written, c, literal), catalogs)
    finished = inputs.query_log.filter((F.col("execution_status") == "FINISHED") & (F.col("start_time") >= midnight_utc(start)))
    queries = by_catalog(finished, lambda c: gov.mentions(F.col("statement_text"), c, literal), catalogs)
    for catalog in catalogs:
        own = Datasets(replace(inputs, lineage_log=lineage[catalog], query_log=queries[catalog]),
                       replace(settings, catalog=catalog, lineage_cap=None))
        tables |= {(catalog, "table_lineage_full"): own.table_lineage, (catalog, "query_activity"): own.query_activity}
    names = {key: key[1] if key[0] is None else f"{key[1]}_{catalog_suffix(key[0])}" for key in tables}
    store.replace_all({names[key]: table for key, table in tables.items()})
    sizes = dict(store.row_counts(names.values()))
    return literal_rows(spark, [(*key, sizes[name]) for key, name in names.items()],
                        "catalog_name string, dataset string, row_count bigint")


def platform_refresh_job(spark: SparkSession, base_dir: str, target: str | None = None,
                         settings: ReportSettings = PLATFORM_SETTINGS,
                         catalogs: Sequence[str] | None = None) -> DataFrame:
    """Write the governance datasets of every catalog as catalog tables and report their sizes.

    Without ``catalogs``, those of the schema registry are taken. Without ``target``,
    tables go to the schema ``governance_platform``, made in the shared folder if there is none.
    """
    inputs = GovernanceInputs.load(spark, base_dir)
    if catalogs is None:
        named = inputs.schema_registry.select("catalog_name").filter("catalog_name IS NOT NULL").distinct()
        catalogs = sorted(row.catalog_name for row in named.collect())
    if target is None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {PLATFORM_SCHEMA} LOCATION '{fresh_dir(spark, 'platform')}'")
        target = f"catalog:{PLATFORM_SCHEMA}"
    return platform_refresh(spark, inputs, settings, catalogs, TableStore(spark, target))
