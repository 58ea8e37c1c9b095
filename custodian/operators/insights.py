"""Cross-dataset views and approximate summaries of the governance datasets.

These combine datasets the dashboard shows separately: every owner's
counters at once, per-user activity across audit and query logs, stale
tables that are still being read, and sketches (distinct users, duration
quantiles, most-accessed objects) that stay cheap on very large logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.columns import date_literal, midnight_utc, name_part, window_start
from custodian.operators.catalog import READ_PRIVILEGES, USE_SCHEMA
from custodian.operators.governance import BASE_TABLE_TYPES, mentions, owner_tags

# Audit actions that read a table's data or metadata.
READ_ACTIONS = ("getTable", "generateTemporaryTableCredential")


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def owner_scorecard(owned: DataFrame, permissions: DataFrame, freshness: DataFrame) -> DataFrame:
    """The ownership page's four counters for every business owner (NULL one owner of its own).

    Each dataset is counted per owner first; the small per-owner rows are
    then stacked and summed, so no join on a possibly NULL key is needed.
    """
    schemas = owned.groupBy("business_owner").agg(
        F.count(F.lit(1)).alias("schemas_owned"), _zero().alias("total_tables"),
        _zero().alias("total_grants"), _zero().alias("freshness_issues"))
    tables = freshness.groupBy("business_owner").agg(
        _zero().alias("schemas_owned"), F.count(F.lit(1)).alias("total_tables"),
        _zero().alias("total_grants"),
        F.count_if(F.col("freshness_status") != "Fresh").alias("freshness_issues"))
    grants = permissions.groupBy("business_owner").agg(
        _zero().alias("schemas_owned"), _zero().alias("total_tables"),
        F.count(F.lit(1)).alias("total_grants"), _zero().alias("freshness_issues"))
    measures = ["schemas_owned", "total_tables", "total_grants", "freshness_issues"]
    return (schemas.unionByName(tables).unionByName(grants)
            .groupBy("business_owner")
            .agg(*[F.sum(m).alias(m) for m in measures]))


def user_activity_summary(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user: audit events, distinct objects touched and finished queries.

    ``events`` is the uncapped audit trail and ``activity`` the per-day query
    activity. Users are compared exactly; events without a user are skipped.
    """
    audit_side = (events.filter(F.col("user_email").isNotNull())
                  .groupBy(F.col("user_email").alias("user"))
                  .agg(F.count(F.lit(1)).alias("audit_events"),
                       F.count_distinct("object_accessed").alias("distinct_objects"),
                       _zero().alias("finished_queries")))
    query_side = (activity.filter(F.col("user_name").isNotNull())
                  .groupBy(F.col("user_name").alias("user"))
                  .agg(_zero().alias("audit_events"), _zero().alias("distinct_objects"),
                       F.sum("query_count").alias("finished_queries")))
    measures = ["audit_events", "distinct_objects", "finished_queries"]
    return (audit_side.unionByName(query_side)
            .groupBy("user").agg(*[F.sum(m).alias(m) for m in measures]))


def critical_tables_read(freshness: DataFrame, events: DataFrame) -> DataFrame:
    """Owned base tables in Critical freshness that audit events still read.

    Reads are aggregated per object before the join, so a much-read table
    contributes one row to the join however many reads it had.
    """
    reads = (events.filter(F.col("action_name").isin(*READ_ACTIONS)
                           & F.col("object_accessed").isNotNull())
             .groupBy("object_accessed")
             .agg(F.count(F.lit(1)).alias("read_events"),
                  F.count_distinct("user_email").alias("readers")))
    critical = (freshness.filter(F.col("freshness_status") == "Critical")
                .withColumn("object_accessed",
                            F.concat("table_catalog", F.lit("."), "table_schema", F.lit("."),
                                     "table_name")))
    return (critical.join(reads, "object_accessed", "inner")
            .select("table_catalog", "table_schema", "table_name", "business_owner",
                    "hours_since_update", "read_events", "readers"))


def unique_users_approx(events: DataFrame, relative_error: float = 0.0125) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL user e-mails; one row, 0 on empty input.

    The default standard error of 1.25% (8,192 registers) keeps a 5% error
    bound four standard errors away.
    """
    return events.agg(
        F.approx_count_distinct("user_email", rsd=relative_error).cast("double")
        .alias("approx_unique_users"))


def query_duration_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of finished-query duration per user.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``1/accuracy`` of the group size; it aggregates
    partially before the shuffle, so a very busy user is no hot spot.
    """
    finished = history.filter((F.col("execution_status") == "FINISHED")
                              & F.col("total_duration_ms").isNotNull())
    quantiles = F.percentile_approx("total_duration_ms", [0.5, 0.95], accuracy)
    return (finished.groupBy("executed_by")
            .agg(F.count(F.lit(1)).alias("query_count"), quantiles.alias("q"))
            .select("executed_by", "query_count",
                    F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_ms")))


def top_objects_approx(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Catalog objects holding at least ``share`` of the audit events that name an object.

    Counts are exact: a grouped count aggregates partially on every
    partition, so a hot object costs one partial row per partition. The
    total is a scalar subquery evaluated once.
    """
    named = events.filter(F.col("object_accessed").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    return (named.groupBy("object_accessed").agg(F.count(F.lit(1)).alias("est_count"))
            .filter(F.col("est_count") >= total * F.lit(share)))


def _squashed(name: F.Column) -> F.Column:
    return F.regexp_replace(F.lower(F.trim(name)), "[^a-z]", "")


def unowned_schemas(schema_tags: DataFrame, schemata: DataFrame, tables: DataFrame,
                    owner_tag: str = "business_owner") -> DataFrame:
    """Registered schemas that the ownership datasets cannot attribute.

    A schema without a tag named exactly ``owner_tag`` is invisible to every
    owner. For each, this reports the owner the registry records, its number
    of base tables and the closest tag that looks like an owner tag (same
    letters after dropping case, blanks and punctuation), which is usually a
    misspelling to fix.
    """
    key = ["catalog_name", "schema_name"]
    counts = (tables.filter(F.col("table_type").isin(*BASE_TABLE_TYPES))
              .groupBy(F.col("table_catalog").alias("catalog_name"),
                       F.col("table_schema").alias("schema_name"))
              .agg(F.count(F.lit(1)).alias("base_tables")))
    near = (schema_tags
            .filter((_squashed(F.col("tag_name")) == _squashed(F.lit(owner_tag)))
                    & (F.col("tag_name") != owner_tag))
            .groupBy(*key)
            .agg(F.min(F.struct("tag_name", "tag_value")).alias("near")))
    return (schemata.select(*key, "schema_owner")
            .join(owner_tags(schema_tags).select(*key), key, "left_anti")
            .join(counts, key, "left")
            .join(near, key, "left")
            .select(*key, "schema_owner",
                    F.coalesce("base_tables", F.lit(0).cast("bigint")).alias("base_tables"),
                    F.col("near.tag_name").alias("near_miss_tag"),
                    F.col("near.tag_value").alias("near_miss_value")))


def query_failures(history: DataFrame, catalog: str, as_of, days: int = 30,
                   literal: bool = False) -> DataFrame:
    """Per user and UTC day: statements mentioning ``catalog`` that finished, failed or were canceled.

    ``failure_rate`` is failed / (finished + failed + canceled), rounded to 4
    places; running statements are not counted.
    """
    start = window_start(as_of, days)
    status = F.col("execution_status")
    done = (history.filter((F.col("start_time") >= midnight_utc(start))
                           & status.isin("FINISHED", "FAILED", "CANCELED")
                           & mentions(F.col("statement_text"), catalog, literal)))
    return (done.groupBy(F.col("executed_by").alias("user_name"),
                         F.date_trunc("DAY", F.col("start_time")).alias("query_date"))
            .agg(F.count_if(status == "FINISHED").alias("finished"),
                 F.count_if(status == "FAILED").alias("failed"),
                 F.count_if(status == "CANCELED").alias("canceled"))
            .withColumn("failure_rate",
                        F.round(F.col("failed") / (F.col("finished") + F.col("failed")
                                                   + F.col("canceled")), 4)))


def grant_gaps(privileges: DataFrame, schema_tags: DataFrame) -> DataFrame:
    """Per business owner: grantees that can read an owned schema but hold no USE SCHEMA on it.

    With SELECT alone such a reader cannot reach the schema's tables; ALL
    PRIVILEGES usually includes the missing right. These are the grants that
    record maintenance would add. Grants are reduced to distinct
    (catalog, schema, grantee) triples before any join.
    """
    key = ["catalog_name", "schema_name", "grantee"]
    readers = (privileges.filter(F.col("privilege_type").isin(*READ_PRIVILEGES))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("read_grants")))
    users = privileges.filter(F.col("privilege_type") == USE_SCHEMA).select(*key).distinct()
    return (readers.join(users, key, "left_anti")
            .join(owner_tags(schema_tags), ["catalog_name", "schema_name"], "inner")
            .select("business_owner", *key, "read_grants"))


def critical_tables(freshness: DataFrame) -> DataFrame:
    """Owned base tables in Critical freshness with their ``full_name``."""
    return (freshness.filter(F.col("freshness_status") == "Critical")
            .withColumn("full_name", F.concat("table_catalog", F.lit("."), "table_schema",
                                              F.lit("."), "table_name")))


def stale_upstreams(freshness: DataFrame, reach: DataFrame) -> DataFrame:
    """Owned base tables in Critical freshness that still feed other tables.

    ``reach`` is the lineage closure (table, downstream table, fewest hops);
    it is summarised per table before the join, so each table meets one row.
    """
    impact = (reach.groupBy(F.col("table_full_name").alias("full_name"))
              .agg(F.count(F.lit(1)).alias("downstream_tables"),
                   F.max("hops").alias("farthest_hops")))
    return (critical_tables(freshness).join(impact, "full_name", "inner")
            .select("table_catalog", "table_schema", "table_name", "business_owner",
                    "hours_since_update", "downstream_tables", "farthest_hops"))


def owner_access(events: DataFrame, schema_tags: DataFrame) -> DataFrame:
    """Who touched each owner's schemas: catalog audit events per business owner and user.

    An event belongs to the schema named by the first two dot-separated parts
    of its object; a repeated owner tag does not count an event twice. Events
    are first reduced per (catalog, schema, user) and
    per distinct object, so the join with the owner tags sees small
    aggregates instead of individual events.
    """
    scoped = (events.filter(F.col("user_email").isNotNull() & F.col("object_accessed").isNotNull())
              .withColumn("catalog_name", name_part(F.col("object_accessed"), 1))
              .withColumn("schema_name", name_part(F.col("object_accessed"), 2)))
    per_object = (scoped.groupBy("catalog_name", "schema_name", "user_email", "object_accessed")
                  .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last")))
    per_schema = (per_object.groupBy("catalog_name", "schema_name", "user_email")
                  .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("objects"),
                       F.max("last").alias("last")))
    owners = owner_tags(schema_tags).distinct()
    return (per_schema.join(owners, ["catalog_name", "schema_name"], "inner")
            .groupBy("business_owner", "user_email")
            .agg(F.sum("n").alias("access_events"), F.sum("objects").alias("distinct_objects"),
                 F.max("last").alias("last_access")))


def dormant_tables(freshness: DataFrame, events: DataFrame) -> DataFrame:
    """Owned base tables that no catalog audit read named in the window: archive candidates."""
    reads = (events.filter(F.col("action_name").isin(*READ_ACTIONS)
                           & F.col("object_accessed").isNotNull())
             .select(F.col("object_accessed").alias("full_name")).distinct())
    named = freshness.withColumn("full_name", F.concat("table_catalog", F.lit("."), "table_schema",
                                                       F.lit("."), "table_name"))
    return (named.join(reads, "full_name", "left_anti")
            .select("table_catalog", "table_schema", "table_name", "business_owner",
                    "freshness_status", "last_altered", "hours_since_update"))


def consumption_by_unit(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily usage per SKU, product and unit within the window.

    The dashboard's consumption adds DBU, GB and GB-month quantities
    together; keeping the unit apart makes each total meaningful.
    Retractions and restatements still net against their originals by
    summation, since a retraction repeats its original's quantity negated.
    """
    start = window_start(as_of, days)
    return (usage.filter(F.col("usage_date") >= date_literal(start))
            .groupBy("usage_date", "sku_name", "billing_origin_product", "usage_unit")
            .agg(F.sum("usage_quantity").alias("total_quantity"),
                 F.count_if(F.col("record_type") != "ORIGINAL").alias("corrections")))


# A three-part table name as it appears in statement text (names are lower case).
TABLE_NAME_PATTERN = r"[a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+"


def table_query_counts(history: DataFrame, tables: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per registered table named in finished statements of the window: statements, users and last use.

    Whole statement texts are scanned, lower-cased, for three-part names, and
    those of ``tables`` are kept: columns and addresses look alike but are none.
    a statement naming a table several times counts once for it. The
    per-(statement, table) rows are deduplicated and then aggregated with a
    partial step, so a table named by most statements is no hot spot.
    """
    start = window_start(as_of, days)
    named = (history
             .filter((F.col("execution_status") == "FINISHED")
                     & (F.col("start_time") >= midnight_utc(start)))
             .select("statement_id", "executed_by", "start_time",
                     F.explode(F.regexp_extract_all(F.lower(F.col("statement_text")),
                                                    F.lit(TABLE_NAME_PATTERN), 0))
                     .alias("table_full_name"))
             .distinct())
    known = tables.select(F.lower(F.concat_ws(".", "table_catalog", "table_schema", "table_name"))
                          .alias("table_full_name"))
    named = named.join(known, "table_full_name", "left_semi")
    return (named.groupBy("table_full_name")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count_distinct("executed_by").alias("users"),
                 F.max("start_time").alias("last_queried")))
