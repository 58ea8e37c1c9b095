"""Table access and the column contracts of the governance inputs.

The governance datasets read eight inputs: a schema registry, schema tags,
a table registry, schema grants and four platform logs. Each is known to the
datasets only by the columns they read; ``REQUIRED_COLUMNS`` lists them. Jobs
validate their inputs against it before writing anything.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from custodian.functions.columns import literal_rows

# Columns each governance input must carry; nested struct fields are dotted.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "schema_registry": ("catalog_name", "schema_name", "comment", "created"),
    "schema_tag_log": ("catalog_name", "schema_name", "tag_name", "tag_value"),
    "table_registry": (
        "table_catalog", "table_schema", "table_name", "table_type",
        "last_altered", "last_altered_by",
    ),
    "schema_grants": (
        "catalog_name", "schema_name", "grantee", "privilege_type", "grantor",
        "is_grantable", "inherited_from",
    ),
    "audit_log": (
        "event_time", "event_date", "user_identity.email", "action_name",
        "request_params", "service_name", "source_ip_address", "response.status_code",
    ),
    "lineage_log": (
        "source_table_full_name", "target_table_full_name", "source_table_catalog",
        "source_table_schema", "target_table_catalog", "target_table_schema",
        "entity_type", "event_time", "event_date",
    ),
    "query_log": (
        "executed_by", "start_time", "total_duration_ms", "read_rows",
        "statement_text", "execution_status",
    ),
    "usage_log": ("usage_date", "sku_name", "billing_origin_product", "usage_quantity"),
}

GOVERNANCE_INPUTS: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

# Columns of the clean audit table that audit ingestion writes; the datasets accept it in
# place of the raw log.
CLEAN_AUDIT_COLUMNS: tuple[str, ...] = (
    "event_time", "event_date", "user_email", "action_name", "object_accessed",
    "service_name", "source_ip_address", "status_code",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan table ``name`` registered in Spark's catalog under ``namespace`` (``catalog.schema``)."""
    return spark.table(f"{namespace}.{name}")


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables from a folder of Parquet tables, or from a catalog namespace.

    ``base_dir`` of the form ``catalog:<namespace>`` reads catalog tables
    ``<namespace>.<name>``; anything else is a folder path.
    """
    names = list(names)
    if base_dir.startswith("catalog:"):
        namespace = base_dir[len("catalog:"):]
        return {name: read_catalog_table(spark, namespace, name) for name in names}
    if len(names) == 1:
        return {names[0]: read_table(spark, base_dir, names[0])}
    # Listing files and reading Parquet footers is driver-side I/O; do it for all tables at once.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = pool.map(lambda n: read_table(spark, base_dir, n), names)
        return dict(zip(names, frames))


def field_type(schema: T.StructType, dotted: str) -> T.DataType | None:
    """Type of a possibly nested column, matched exactly and case-sensitively."""
    current: T.DataType = schema
    for part in dotted.split("."):
        if not isinstance(current, T.StructType):
            return None
        match = [f for f in current.fields if f.name == part]
        if not match:
            return None
        current = match[0].dataType
    return current


def column_report(tables: Mapping[str, DataFrame | None]) -> list[tuple[str, str, bool, str | None]]:
    """(table, column, present, type) for every required column of the given inputs.

    A table given as None (it could not be read) has every column absent.
    """
    rows = []
    for name, columns in REQUIRED_COLUMNS.items():
        if name not in tables:
            continue
        schema = tables[name].schema if tables[name] is not None else T.StructType([])
        for column in columns:
            found = field_type(schema, column)
            rows.append((name, column, found is not None,
                         found.simpleString() if found is not None else None))
    return rows


CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("present", T.BooleanType(), False),
    T.StructField("data_type", T.StringType(), True),
])


def readable_tables(spark: SparkSession, base_dir: str,
                    names: Iterable[str]) -> dict[str, DataFrame | None]:
    """Like ``read_tables``, with None for a table that does not exist."""
    def attempt(name: str) -> DataFrame | None:
        try:
            return read_tables(spark, base_dir, [name])[name]
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return None
            raise

    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(zip(names, pool.map(attempt, names)))


def check_system_tables(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per required column: whether it exists and its Spark type.

    Only the schemas are inspected; no data is read.
    """
    return literal_rows(spark, column_report(tables), CHECK_SCHEMA)


class MissingColumnsError(ValueError):
    """An input lacks columns that the datasets read."""


def require_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``MissingColumnsError`` naming every absent required column.

    An audit input may also be the clean audit table (``CLEAN_AUDIT_COLUMNS``).
    """
    clean_audit = ("audit_log" in tables and tables["audit_log"] is not None and all(
        field_type(tables["audit_log"].schema, c) is not None for c in CLEAN_AUDIT_COLUMNS))
    missing = [f"{t}.{c}" for t, c, present, _ in column_report(tables)
               if not present and not (t == "audit_log" and clean_audit)]
    absent_tables = [t for t in tables if t not in REQUIRED_COLUMNS]
    if missing:
        raise MissingColumnsError("inputs lack required columns: " + ", ".join(missing))
    if absent_tables:
        raise MissingColumnsError("unknown governance inputs: " + ", ".join(absent_tables))
