"""Report tables behind the dashboard's three pages.

Each function takes one governance dataset and returns the table a widget
shows: counters (one row, also on empty input), grouped counts and detail
tables. The filters a reader can set are ``filter_owner`` and
``filter_dates``; the option lists of those filters are ``owner_options``
and ``date_options``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions.columns import date_literal


def _counter(df: DataFrame, name: str, predicate: Column | None = None) -> DataFrame:
    """One-row count of ``df`` (of rows where ``predicate`` holds), 0 on empty input."""
    measure = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    return df.agg(measure.alias(name))


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# Ownership and governance page -------------------------------------------------

def owner_options(owned: DataFrame, others: Column | None = None) -> DataFrame:
    """Each business owner with the number of owned-schema rows it selects.

    ``others`` is the predicate of any other active filter; rows failing it
    are not counted.
    """
    measure = F.count(F.lit(1)) if others is None else F.count_if(others)
    return owned.groupBy("business_owner").agg(measure.alias("match_count"))


def filter_owner(dataset: DataFrame, owner: str) -> DataFrame:
    """Rows of any owner-carrying dataset whose business_owner equals ``owner`` exactly."""
    return dataset.filter(F.col("business_owner") == owner)


def schemas_owned(owned: DataFrame) -> DataFrame:
    return _counter(owned, "schemas_owned")


def total_tables(freshness: DataFrame) -> DataFrame:
    return _counter(freshness, "total_tables")


def total_grants(permissions: DataFrame) -> DataFrame:
    return _counter(permissions, "total_grants")


def freshness_issues(freshness: DataFrame) -> DataFrame:
    return _counter(freshness, "freshness_issues", F.col("freshness_status") != "Fresh")


def schema_details(owned: DataFrame) -> DataFrame:
    return owned.select("catalog_name", "schema_name", "business_owner",
                        "schema_description", "table_count")


def grants_by_grantee(permissions: DataFrame) -> DataFrame:
    """Grant counts per (grantee, privilege), grantees ordered by their total grants.

    The per-grantee total is a window over already counted pairs, so each
    window partition holds one row per privilege of one grantee.
    """
    counted = _count_by(permissions, ["grantee", "privilege_type"], "grant_count")
    total = F.sum("grant_count").over(Window.partitionBy("grantee"))
    return (counted.withColumn("grantee_total", total)
            .orderBy(F.col("grantee_total").desc(), F.col("grantee").asc_nulls_first(),
                     F.col("grant_count").desc(), F.col("privilege_type").asc_nulls_first())
            .select("grantee", "privilege_type", "grant_count"))


def permission_details(permissions: DataFrame) -> DataFrame:
    return permissions.select("schema_name", "grantee", "privilege_type", "grantor", "is_grantable")


def freshness_overview(freshness: DataFrame) -> DataFrame:
    return _count_by(freshness, ["freshness_status"], "table_count")


def freshness_details(freshness: DataFrame) -> DataFrame:
    return (freshness
            .select("table_schema", "table_name", "last_altered", "hours_since_update",
                    "freshness_status", "last_altered_by")
            .orderBy(F.col("last_altered").desc_nulls_last()))


# Audit trail and access page ---------------------------------------------------

def date_options(trail: DataFrame, others: Column | None = None) -> DataFrame:
    """Each event date of the audit trail with the number of rows it holds."""
    measure = F.count(F.lit(1)) if others is None else F.count_if(others)
    return (trail.filter(F.col("event_date").isNotNull())
            .groupBy("event_date").agg(measure.alias("match_count")))


def filter_dates(trail: DataFrame, start: date, end: date) -> DataFrame:
    """Audit trail rows dated from ``start`` to ``end``, both inclusive."""
    return trail.filter(F.col("event_date").between(date_literal(start), date_literal(end)))


def total_audit_events(trail: DataFrame) -> DataFrame:
    return _counter(trail, "audit_events")


def unique_users(trail: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL user e-mails."""
    return trail.agg(F.count_distinct("user_email").alias("unique_users"))


def access_over_time(trail: DataFrame) -> DataFrame:
    return (trail.groupBy(F.date_trunc("DAY", F.col("event_time")).alias("event_day"), "action_name")
            .agg(F.count(F.lit(1)).alias("event_count")))


def top_accessing_users(trail: DataFrame) -> DataFrame:
    """Events per user (NULL a user of its own), busiest first."""
    return (_count_by(trail, ["user_email"], "access_count")
            .orderBy(F.col("access_count").desc(), F.col("user_email").asc_nulls_first()))


def events_by_type(trail: DataFrame) -> DataFrame:
    return _count_by(trail, ["action_name"], "event_count")


def audit_details(trail: DataFrame) -> DataFrame:
    return (trail.select("event_time", "user_email", "action_name", "object_accessed",
                         "source_ip_address", "status_code")
            .orderBy(F.col("event_time").desc()))


# Lineage and usage page ---------------------------------------------------------

def lineage_details(lineage: DataFrame) -> DataFrame:
    return (lineage.select("source_table_full_name", "target_table_full_name", "entity_type",
                           "event_time")
            .orderBy(F.col("event_time").desc()))


def most_derived_tables(lineage: DataFrame) -> DataFrame:
    """Edge events per target table (NULL a target of its own), most derived first."""
    return (_count_by(lineage, ["target_table_full_name"], "edge_count")
            .orderBy(F.col("edge_count").desc(), F.col("target_table_full_name").asc_nulls_first()))


def lineage_by_entity_type(lineage: DataFrame) -> DataFrame:
    return _count_by(lineage, ["entity_type"], "edge_count")


def consumption_over_time(usage_by_sku: DataFrame) -> DataFrame:
    """Daily quantity per originating product, summed across SKUs."""
    return (usage_by_sku.groupBy("usage_date", "billing_origin_product")
            .agg(F.sum("total_dbus").alias("total_dbus")))


def most_active_users(activity: DataFrame) -> DataFrame:
    return (activity.groupBy("user_name").agg(F.sum("query_count").alias("query_count"))
            .orderBy(F.col("query_count").desc(), F.col("user_name").asc_nulls_first()))


def queries_over_time(activity: DataFrame) -> DataFrame:
    return activity.groupBy("query_date").agg(F.sum("query_count").alias("query_count"))
