"""Catalog records kept as tables: schemas, owner tags, grants, lineage and table inventory.

Spark's catalog has no schema tags, grants or lineage log, so these
operators maintain those records as ordinary tables. Each takes the current
records and the requested changes and returns the new records; applying the
same changes again returns the same rows. They record facts and enforce
nothing. Write the result to a new location, never over the records being
read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.columns import name_part, utc_instant
from custodian.operators.governance import OWNER_TAG

SCHEMA_KEY = ["catalog_name", "schema_name"]
TAG_KEY = ["catalog_name", "schema_name", "tag_name"]
GRANT_KEY = ["catalog_name", "schema_name", "grantee", "privilege_type"]
GRANT_COLUMNS = ["grantor", "grantee", "catalog_name", "schema_name", "privilege_type",
                 "is_grantable", "inherited_from"]
READ_PRIVILEGES = ("SELECT", "ALL PRIVILEGES")
USE_SCHEMA = "USE SCHEMA"


def register_schemas(schemata: DataFrame, requested: DataFrame, as_of: datetime) -> DataFrame:
    """Add every requested (catalog_name, schema_name) the registry lacks.

    Existing rows are returned unchanged; a new schema gets a NULL comment and
    ``created = as_of``. A pair requested many times is added once.
    """
    existing = schemata.select("catalog_name", "schema_name", "comment", "created")
    missing = (requested.select(*SCHEMA_KEY)
               .filter(F.col("catalog_name").isNotNull() & F.col("schema_name").isNotNull())
               .distinct()
               .join(existing.select(*SCHEMA_KEY), SCHEMA_KEY, "left_anti")
               .select(*SCHEMA_KEY, F.lit(None).cast("string").alias("comment"),
                       utc_instant(as_of).alias("created")))
    return existing.unionByName(missing)


def owner_tag_updates(schemata: DataFrame) -> DataFrame:
    """One business_owner tag per schema whose registry row names an owner."""
    return (schemata.filter(F.col("schema_owner").isNotNull())
            .select(*SCHEMA_KEY, F.lit(OWNER_TAG).alias("tag_name"),
                    F.col("schema_owner").alias("tag_value")))


def set_schema_tags(schema_tags: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert tags on (catalog_name, schema_name, tag_name); the update's value wins.

    Every existing row whose key has an update is replaced by that single
    update row; other keys keep all their rows, repeats included.
    """
    current = schema_tags.select(*TAG_KEY, "tag_value")
    fresh = updates.select(*TAG_KEY, "tag_value").dropDuplicates(TAG_KEY)
    kept = current.join(fresh.select(*TAG_KEY), TAG_KEY, "left_anti")
    return kept.unionByName(fresh)


def use_schema_requests(privileges: DataFrame) -> DataFrame:
    """A USE SCHEMA request for every grantee holding a read privilege on a schema."""
    return (privileges.filter(F.col("privilege_type").isin(*READ_PRIVILEGES))
            .select("catalog_name", "schema_name", "grantee",
                    F.lit(USE_SCHEMA).alias("privilege_type")))


def apply_grants(privileges: DataFrame, requests: DataFrame, grantor: str = "admin") -> DataFrame:
    """Record each requested (catalog, schema, grantee, privilege) that no grant row has yet.

    Existing rows stay as they are, repeats included. New rows carry
    ``grantor``, is_grantable 'NO' and inherited_from 'NONE'. ALL PRIVILEGES
    stays one row.
    """
    current = privileges.select(*GRANT_COLUMNS)
    missing = (requests.select(*GRANT_KEY).distinct()
               .join(current.select(*GRANT_KEY), GRANT_KEY, "left_anti")
               .select(F.lit(grantor).alias("grantor"), "grantee", "catalog_name", "schema_name",
                       "privilege_type", F.lit("NO").alias("is_grantable"),
                       F.lit("NONE").alias("inherited_from")))
    return current.unionByName(missing)


def lineage_edges(runs: DataFrame) -> DataFrame:
    """One edge per distinct source of each run.

    ``runs`` describes each run by target_table_full_name, entity_type and
    event_time, and its sources either as an array column ``sources`` (one
    row per run) or as one row per (run, source) with a column
    ``source_table_full_name`` and any run identifier columns. The long form
    is deduplicated as a hash aggregate, so a run read a very large number of
    times costs one partial row per partition. Catalog and schema are the
    first and second dot-separated parts of each name.
    """
    source = F.col("source_table_full_name")
    target = F.col("target_table_full_name")
    if "sources" in runs.columns:
        pairs = runs.select(
            F.explode(F.array_distinct(F.filter("sources", lambda s: s.isNotNull())))
            .alias("source_table_full_name"),
            "target_table_full_name", "entity_type", "event_time")
    else:
        pairs = runs.filter(source.isNotNull()).distinct()
    return pairs.select(source, target,
                        name_part(source, 1).alias("source_table_catalog"),
                        name_part(source, 2).alias("source_table_schema"),
                        name_part(target, 1).alias("target_table_catalog"),
                        name_part(target, 2).alias("target_table_schema"),
                        "entity_type", "event_time")


def table_inventory(lineage: DataFrame) -> DataFrame:
    """The latest write of every written table: time, writer and table type.

    Among writes sharing the latest time the smallest (writer, type) wins,
    NULL after any value. The log is first reduced to the latest time per
    table, writer and type, which is a hash aggregate with a partial step; the
    choice is made among those few rows.
    """
    writes = (lineage.filter(F.col("target_table_full_name").isNotNull())
              .groupBy("target_table_catalog", "target_table_schema", "target_table_name",
                       "created_by", "target_type")
              .agg(F.max("event_time").alias("event_time")))
    pick = F.min(F.struct(
        (-F.unix_micros(F.col("event_time"))).alias("newest_first"),
        F.col("created_by").isNull().alias("writer_missing"),
        F.col("created_by").alias("writer"),
        F.col("target_type").isNull().alias("type_missing"),
        F.col("target_type").alias("type"),
        F.col("event_time").alias("time")))
    return (writes
            .groupBy(F.col("target_table_catalog").alias("table_catalog"),
                     F.col("target_table_schema").alias("table_schema"),
                     F.col("target_table_name").alias("table_name"))
            .agg(pick.alias("w"))
            .select("table_catalog", "table_schema", "table_name",
                    F.col("w.type").alias("table_type"),
                    F.col("w.time").alias("last_altered"),
                    F.col("w.writer").alias("last_altered_by")))
