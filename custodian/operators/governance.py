"""The seven governance datasets and the log health check.

Each dataset is a lazy DataFrame over the governance inputs. "Owned" means
joined on (catalog, schema) to the schema tags named exactly
``business_owner``; every such tag row yields its own output row, and the tag
value becomes ``business_owner``. A trailing window of ``days`` starts at the
UTC date of ``as_of`` minus ``days`` and has no upper bound.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.columns import (
    date_literal,
    midnight_utc,
    utc_instant,
    whole_hours_between,
    window_start,
)

OWNER_TAG = "business_owner"
BASE_TABLE_TYPES = ("MANAGED", "EXTERNAL")

# The catalog service and the catalog actions that the audit trail reports.
CATALOG_SERVICE = "unityCatalog"
CATALOG_ACTIONS = (
    "getTable", "createTable", "deleteTable", "getSchema", "createSchema",
    "alterSchema", "generateTemporaryTableCredential", "updatePermissions",
    "getPermissions",
)

AUDIT_TRAIL_COLUMNS = (
    "event_time", "event_date", "user_email", "action_name", "object_accessed",
    "service_name", "source_ip_address", "status_code",
)
LINEAGE_COLUMNS = (
    "source_table_full_name", "target_table_full_name", "source_table_catalog",
    "source_table_schema", "target_table_catalog", "target_table_schema",
    "entity_type", "event_time",
)


def owner_tags(schema_tags: DataFrame) -> DataFrame:
    """(catalog_name, schema_name, business_owner) for every exact owner tag row."""
    return (schema_tags
            .filter(F.col("tag_name") == OWNER_TAG)
            .select("catalog_name", "schema_name", F.col("tag_value").alias("business_owner")))


def owned_schemas(schema_tags: DataFrame, schemata: DataFrame, tables: DataFrame) -> DataFrame:
    """Owned schemas with description, creation time and number of base tables.

    Tables are counted per (catalog, schema) before the join, so the join sees
    one row per schema however many tables a schema holds.
    """
    table_counts = (tables
                    .filter(F.col("table_type").isin(*BASE_TABLE_TYPES))
                    .groupBy(F.col("table_catalog").alias("catalog_name"),
                             F.col("table_schema").alias("schema_name"))
                    .agg(F.count(F.lit(1)).alias("table_count")))
    registry = schemata.select("catalog_name", "schema_name",
                               F.col("comment").alias("schema_description"),
                               F.col("created").alias("schema_created"))
    return (owner_tags(schema_tags)
            .join(registry, ["catalog_name", "schema_name"], "inner")
            .join(table_counts, ["catalog_name", "schema_name"], "left")
            .select("catalog_name", "schema_name", "business_owner", "schema_description",
                    "schema_created",
                    F.coalesce(F.col("table_count"), F.lit(0).cast("bigint")).alias("table_count")))


def schema_permissions(privileges: DataFrame, schema_tags: DataFrame) -> DataFrame:
    """Grants on owned schemas with the schema's owner; nothing is deduplicated."""
    return (privileges
            .join(owner_tags(schema_tags), ["catalog_name", "schema_name"], "inner")
            .select("schema_name", "grantee", "privilege_type", "grantor", "is_grantable",
                    "inherited_from", "business_owner"))


def freshness_status(hours: Column, fresh_hours: int = 24, stale_hours: int = 72) -> Column:
    """'Fresh' under ``fresh_hours``, 'Stale' under ``stale_hours``, else 'Critical' (NULL too)."""
    return (F.when(hours < fresh_hours, "Fresh")
            .when(hours < stale_hours, "Stale")
            .otherwise("Critical"))


def table_freshness(tables: DataFrame, schema_tags: DataFrame, as_of: datetime,
                    fresh_hours: int = 24, stale_hours: int = 72,
                    sort: bool = True) -> DataFrame:
    """Owned base tables classified by whole hours since their last change, newest first."""
    owners = owner_tags(schema_tags).withColumnsRenamed(
        {"catalog_name": "table_catalog", "schema_name": "table_schema"})
    hours = whole_hours_between(F.col("last_altered"), utc_instant(as_of))
    result = (tables
              .filter(F.col("table_type").isin(*BASE_TABLE_TYPES))
              .join(owners, ["table_catalog", "table_schema"], "inner")
              .withColumn("hours_since_update", hours)
              .select("table_catalog", "table_schema", "table_name", "table_type",
                      "last_altered", "last_altered_by", "hours_since_update",
                      freshness_status(F.col("hours_since_update"), fresh_hours, stale_hours)
                      .alias("freshness_status"),
                      "business_owner"))
    if sort:
        result = result.orderBy(F.col("last_altered").desc_nulls_last())
    return result


def request_object(params: Column) -> Column:
    """Catalog object named by a request: key ``full_name_arg``, else ``name``."""
    return F.coalesce(F.try_element_at(params, F.lit("full_name_arg")),
                      F.try_element_at(params, F.lit("name")))


def catalog_events(audit: DataFrame, service: str = CATALOG_SERVICE,
                   actions: Sequence[str] = CATALOG_ACTIONS) -> DataFrame:
    """Audit rows of the catalog service with a reported action, flattened.

    ``audit`` is either the raw log (nested identity, request and response)
    or the clean table that audit ingestion writes, which already carries
    user_email, object_accessed and status_code and is partitioned by
    event_date, so that the window prunes whole partitions.
    """
    chosen = audit.filter((F.col("service_name") == service) & F.col("action_name").isin(*actions))
    if "user_email" in audit.columns:
        return chosen.select(*AUDIT_TRAIL_COLUMNS)
    return chosen.select("event_time", "event_date",
                         F.col("user_identity.email").alias("user_email"),
                         "action_name",
                         request_object(F.col("request_params")).alias("object_accessed"),
                         "service_name", "source_ip_address",
                         F.col("response.status_code").alias("status_code"))


def newest(df: DataFrame, time_col: str, columns: Sequence[str], limit: int) -> DataFrame:
    """The ``limit`` rows with the latest ``time_col``.

    Ties at the cut are broken by the remaining columns ascending, NULLs
    first, so the result does not depend on partitioning. Spark plans the
    sort next to the limit as a per-partition top-k followed by one merge.
    """
    order = [F.col(time_col).desc()] + [F.col(c).asc_nulls_first() for c in columns if c != time_col]
    return df.orderBy(*order).limit(limit)


def audit_trail(audit: DataFrame, as_of: datetime, days: int = 30, limit: int | None = 1000,
                service: str = CATALOG_SERVICE,
                actions: Sequence[str] = CATALOG_ACTIONS) -> DataFrame:
    """Catalog-service audit events dated within the window, newest ``limit`` of them.

    ``limit=None`` returns every qualifying event. No catalog filter applies.
    """
    start = window_start(as_of, days)
    events = catalog_events(audit.filter(F.col("event_date") >= date_literal(start)),
                            service, actions)
    if limit is None:
        return events
    return newest(events, "event_time", AUDIT_TRAIL_COLUMNS, limit)


def catalog_match(full_name: Column, catalog: str, literal: bool = False) -> Column:
    """Whether a table name lies in ``catalog``.

    By default this is ``LIKE '<catalog>.%'`` with the name used as a pattern,
    so ``_`` in it matches any one character. ``literal=True`` compares the
    prefix exactly.
    """
    if literal:
        return full_name.startswith(f"{catalog}.")
    return full_name.like(f"{catalog}.%")


def fixed_prefix(pattern: str) -> str:
    """The text of a LIKE pattern before its first wildcard or escape."""
    return re.split(r"[_%\\]", pattern, maxsplit=1)[0]


def table_lineage(lineage: DataFrame, catalog: str, as_of: datetime, days: int = 30,
                  limit: int | None = 500, literal: bool = False) -> DataFrame:
    """Lineage edges dated within the window touching ``catalog`` at either end, newest first."""
    start = window_start(as_of, days)
    src, dst = F.col("source_table_full_name"), F.col("target_table_full_name")
    touches = catalog_match(src, catalog, literal) | catalog_match(dst, catalog, literal)
    prefix = fixed_prefix(f"{catalog}.%")
    if not literal and prefix:
        # Implied by the pattern; as plain prefix tests it reaches the Parquet reader, which
        # skips row groups by their min/max statistics.
        touches = (src.startswith(prefix) | dst.startswith(prefix)) & touches
    edges = (lineage
             .filter((F.col("event_date") >= date_literal(start)) & touches)
             .select(*LINEAGE_COLUMNS))
    if limit is None:
        return edges
    return newest(edges, "event_time", LINEAGE_COLUMNS, limit)


def mentions(text: Column, catalog: str, literal: bool = False) -> Column:
    """Whether a statement mentions ``catalog``: ``LIKE '%<catalog>%'`` or, literally, a substring."""
    if literal:
        return text.contains(catalog)
    pattern = f"%{catalog}%"
    # Each wildcard-free piece of the pattern must occur in a match; plain substring tests
    # reject most statements before the pattern (a regular expression) is evaluated.
    pieces = [p for p in re.split(r"[_%]", catalog) if p]
    if "\\" in catalog or not pieces:
        return text.like(pattern)
    cheap = text.contains(pieces[0])
    for piece in pieces[1:]:
        cheap = cheap & text.contains(piece)
    return cheap & text.like(pattern)


def query_activity(history: DataFrame, catalog: str, as_of: datetime, days: int = 30,
                   literal: bool = False, sort: bool = True) -> DataFrame:
    """Finished statements mentioning ``catalog``, per user and UTC day."""
    start = window_start(as_of, days)
    result = (history
              .filter((F.col("execution_status") == "FINISHED")
                      & (F.col("start_time") >= midnight_utc(start))
                      & mentions(F.col("statement_text"), catalog, literal))
              .groupBy(F.col("executed_by").alias("user_name"),
                       F.date_trunc("DAY", F.col("start_time")).alias("query_date"))
              .agg(F.count(F.lit(1)).alias("query_count"),
                   (F.sum("total_duration_ms") / F.lit(Decimal("1000.0"))).alias("total_duration_secs"),
                   F.sum("read_rows").alias("total_rows_read")))
    if sort:
        result = result.orderBy(F.col("query_date").desc())
    return result


def consumption(usage: DataFrame, as_of: datetime, days: int = 30, sort: bool = True) -> DataFrame:
    """Usage quantity per day, SKU and originating product within the window.

    Every record type is summed as stored: retractions are negative and
    restatements add their quantity. Units are not converted.
    """
    start = window_start(as_of, days)
    result = (usage
              .filter(F.col("usage_date") >= date_literal(start))
              .groupBy("usage_date", "sku_name", "billing_origin_product")
              .agg(F.sum("usage_quantity").alias("total_dbus")))
    if sort:
        result = result.orderBy(F.col("usage_date").desc())
    return result


def log_health(audit: DataFrame, lineage: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    """Rows of each log dated since ``days`` before the UTC date of ``as_of``: always two rows."""
    cutoff = date_literal(window_start(as_of, days))

    def recent(df: DataFrame, label: str) -> DataFrame:
        return (df.filter(F.col("event_date") >= cutoff)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(label).alias("system_table"), "row_count"))

    return recent(audit, "audit").unionByName(recent(lineage, "table_lineage"))
