"""Who can read a schema, who does, and who does so without a grant.

A grant covers its grantee and everybody whom that group holds, at any nesting
depth. Names of grantees, groups, members and users match after lower-casing.
Reads are joined to the grants on their own schema first, so the people whom a
large group covers are never multiplied by the schemas that it may read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.columns import name_part
from custodian.operators import governance as gov
from custodian.operators.graph import directed_reach
from custodian.operators.insights import READ_ACTIONS

SCHEMA = ["catalog_name", "schema_name"]
READ_PRIVILEGES = ("SELECT", "ALL PRIVILEGES")
DENIED = 403


def covered_names(grants: DataFrame, members: DataFrame) -> DataFrame:
    """(holder, name): each lower-cased grantee with all names it covers, itself included.

    Only groups within groups are searched step by step; people join at the end.
    """
    edges = (members.filter(F.col("group_name").isNotNull() & F.col("member_name").isNotNull())
             .select(F.lower("group_name").alias("src"), F.lower("member_name").alias("dst"))
             .distinct())
    grantees = grants.select(F.lower("grantee").alias("start")).distinct()
    groups = edges.select(F.col("src").alias("dst")).distinct()
    nested = directed_reach(edges.join(groups, "dst", "left_semi").select("src", "dst"), grantees)
    holding = (grantees.select("start", F.col("start").alias("src"))
               .unionByName(nested.select("start", F.col("node").alias("src"))))
    return (holding.join(edges, "src").select("start", F.col("dst").alias("name"))
            .unionByName(holding.select("start", F.col("src").alias("name")))
            .distinct()
            .withColumnRenamed("start", "holder"))


def table_reads(audit: DataFrame) -> DataFrame:
    """Distinct read events of the catalog service: event_id, time, lower-cased user, object and denial."""
    return (audit
            .filter((F.col("service_name") == gov.CATALOG_SERVICE) & F.col("action_name").isin(*READ_ACTIONS)
                    & F.col("user_identity.email").isNotNull())
            .select("event_id", "event_time", F.lower("user_identity.email").alias("name"),
                    gov.request_object(F.col("request_params")).alias("object"),
                    F.coalesce(F.col("response.status_code") == DENIED, F.lit(False)).alias("denied"))
            .filter(F.col("object").isNotNull())
            .distinct())


def grant_review(grants: DataFrame, members: DataFrame, audit: DataFrame) -> DataFrame:
    """Per read grant on a schema: the people it covers, how many of them read there, and when last.

    People are covered names with an ``@``. Denied reads do not count, and a read
    counts for every grant that covers its user.
    """
    grants = (grants.filter(F.col("privilege_type").isin(*READ_PRIVILEGES))
              .select(*SCHEMA, "grantee").distinct().withColumn("holder", F.lower("grantee")))
    covered = covered_names(grants, members).filter(F.col("name").contains("@"))
    people = covered.groupBy("holder").agg(F.count(F.lit(1)).alias("people"))
    reads = (table_reads(audit)
             .filter(~F.col("denied") & (F.size(F.split("object", r"\.")) >= 3))
             .groupBy(name_part(F.col("object"), 1).alias("catalog_name"),
                      name_part(F.col("object"), 2).alias("schema_name"), "name")
             .agg(F.max("event_time").alias("last_read")))
    used = (reads.join(grants, SCHEMA)
            .join(covered, ["holder", "name"], "left_semi")
            .groupBy(*SCHEMA, "grantee")
            .agg(F.count(F.lit(1)).alias("readers"), F.max("last_read").alias("last_read")))
    return (grants.join(people, "holder", "left").join(used, [*SCHEMA, "grantee"], "left")
            .select(*SCHEMA, "grantee", F.coalesce("people", F.lit(0)).alias("people"),
                    F.coalesce("readers", F.lit(0)).alias("readers"), "last_read"))


def outside_readers(audit: DataFrame, tables: DataFrame, schema_tags: DataFrame, grants: DataFrame,
                    members: DataFrame) -> DataFrame:
    """Reads of owned base tables by users whom no grant on the schema covers, per owner and UTC day.

    Any privilege covers its holders; owners are not exempt. A read counts for
    each owner of the schema.
    """
    known = (tables.filter(F.col("table_type").isin(*gov.BASE_TABLE_TYPES))
             .select(F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("object"),
                     F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("schema_name"))
             .distinct())
    reads = (table_reads(audit)
             .groupBy("object", "name", F.to_date("event_time").alias("read_date"))
             .agg(F.count(F.lit(1)).alias("reads"), F.count_if("denied").alias("denied"))
             .join(known, "object")
             .groupBy(*SCHEMA, "name", "read_date")
             .agg(F.sum("reads").alias("reads"), F.sum("denied").alias("denied")))
    held = grants.select(*SCHEMA, F.lower("grantee").alias("holder")).distinct()
    inside = (reads.select(*SCHEMA, "name").distinct().join(held, SCHEMA)
              .join(covered_names(grants, members), ["holder", "name"], "left_semi")
              .select(*SCHEMA, "name"))
    return (reads.join(inside, [*SCHEMA, "name"], "left_anti")
            .join(gov.owner_tags(schema_tags).distinct(), SCHEMA)
            .groupBy("business_owner", "read_date")
            .agg(F.sum("reads").alias("outside_reads"), F.sum("denied").alias("denied_reads"),
                 F.count_distinct("name").alias("outside_users")))


USE_PRIVILEGES = ("USE SCHEMA", "ALL PRIVILEGES")


def effective_access(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Everyone who can read each schema, through how many grantees, and whether by a grant of their own.

    Reading takes a read grant and one to use the schema, each held directly or
    through groups. People are names that contain ``@``.
    """
    people = covered_names(grants, members).filter(F.col("name").contains("@"))
    holders = lambda privileges: (grants.filter(F.col("privilege_type").isin(*privileges))
                                  .select(*SCHEMA, F.lower("grantee").alias("holder")).distinct())
    users = holders(USE_PRIVILEGES).join(people, "holder").select(*SCHEMA, "name").distinct()
    return (holders(READ_PRIVILEGES).join(people, "holder")
            .groupBy(*SCHEMA, "name")
            .agg(F.count(F.lit(1)).alias("read_grantees"), F.bool_or(F.col("holder") == F.col("name")).alias("is_direct"))
            .join(users, [*SCHEMA, "name"], "left_semi")
            .select(*SCHEMA, F.col("name").alias("person"), "read_grantees", "is_direct"))
