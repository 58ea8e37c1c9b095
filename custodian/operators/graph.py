"""Lineage graph analysis: downstream reach and connected data-flow islands.

The graph's edges are the distinct (source, target) table pairs of the
lineage log. The analyses iterate joins over the edge list until nothing
changes; every iteration's result is checkpointed to the shared checkpoint
folder, which keeps each iteration's plan short and lets a lost executor's
work be re-read instead of recomputed from the start.

* ``nearest_sources`` is one breadth-first search from many tables together,
  which keeps a single source per table reached.
* ``lineage_reach`` is breadth-first search from every table at once: the
  pairs first reached at hop k are extended by one edge, and pairs already
  known are removed, so each pair is produced with its fewest hops.
* ``lineage_components`` alternates the large-star and small-star steps of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC
  2014), which converge in a logarithmic number of rounds and leave every
  table pointing at the smallest name of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.columns import name_part
from custodian.session import ensure_checkpoint_dir

SRC, DST = "source_table_full_name", "target_table_full_name"


def edge_set(lineage: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs with both ends named, over all dates."""
    return (lineage.filter(F.col(SRC).isNotNull() & F.col(DST).isNotNull())
            .select(F.col(SRC).alias("src"), F.col(DST).alias("dst"))
            .distinct())


def directed_reach(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Every (start, node) joined by a directed path of edges (src, dst), with the fewest hops.

    A node reaches itself only through a cycle. There is no depth limit.
    ``starts`` limits the search to the nodes named in its column ``start``.
    Both ends of every edge must be named. The search itself moves numbers, as
    every hop sends all pairs found so far; names come back at the end.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    # The numbers are only fixed once they are written.
    names = (edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name")))
             .distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint())
    numbered = (edges.join(names.toDF("src", "node"), "src").join(names.toDF("dst", "next"), "dst")
                .select("node", "next").checkpoint())
    level = numbered.toDF("start", "node")
    if starts is not None:
        level = level.join(names.join(starts.withColumnRenamed("start", "name"), "name", "left_semi")
                           .select(F.col("id").alias("start")), "start", "left_semi").checkpoint()
    levels = [level.withColumn("hops", F.lit(1))]
    hop = 1
    while True:
        hop += 1
        known = levels[0].select("start", "node")
        for earlier in levels[1:]:
            known = known.unionByName(earlier.select("start", "node"))
        step = (level.join(numbered, "node")
                .select("start", F.col("next").alias("node"))
                .distinct()
                .join(known, ["start", "node"], "left_anti")
                .checkpoint())
        if step.isEmpty():
            break
        level = step
        levels.append(step.withColumn("hops", F.lit(hop)))
    reach = levels[0]
    for more in levels[1:]:
        reach = reach.unionByName(more)
    return (reach.join(names.toDF("start_name", "start"), "start").join(names.toDF("node_name", "node"), "node")
            .select(F.col("start_name").alias("start"), F.col("node_name").alias("node"), "hops"))


def lineage_reach(spark: SparkSession, lineage: DataFrame,
                  starts: DataFrame | None = None) -> DataFrame:
    """Every (table, downstream table) joined by a directed path, with the fewest hops.

    A table reaches itself only through a cycle. There is no depth limit.
    ``starts`` limits the search to the tables named in its column ``table``.
    """
    if starts is not None:
        starts = starts.withColumnRenamed("table", "start")
    return directed_reach(edge_set(lineage), starts).select(
        F.col("start").alias("table_full_name"), F.col("node").alias("downstream_full_name"),
        F.col("hops").cast("int").alias("hops"))


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Per node that edges (src, dst) reach from ``sources``: fewest hops and the nearest source.

    ``sources`` has one column, ``node``. All of them are searched from at once and
    every node keeps one source only, the smallest name of those equally near, so the
    result has a row per node, not per pair. Sources themselves are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    onward = edges.select(F.col("src").alias("node"), F.col("dst").alias("next"))
    level = sources.distinct().select("node", F.col("node").alias("source"),
                                      F.lit(0).alias("hops")).checkpoint()
    levels = [level]
    while True:
        seen = levels[0].select("node")
        for earlier in levels[1:]:
            seen = seen.unionByName(earlier.select("node"))
        level = (level.join(onward, "node")
                 .groupBy(F.col("next").alias("node"))
                 .agg(F.min("source").alias("source"))
                 .join(seen, "node", "left_anti")
                 .withColumn("hops", F.lit(len(levels)))
                 .checkpoint())
        if level.isEmpty():
            break
        levels.append(level)
    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    return found.filter("hops > 0")


PII_TAG, PII_VALUE = "pii", "true"


def pii_spread(lineage: DataFrame, schema_tags: DataFrame) -> DataFrame:
    """Tables outside the schemas tagged as personal data that are fed from one, however indirectly.

    One such tag row makes a schema personal, whatever other rows say. A table's
    schema is given by the first two parts of its name.
    """
    edges = edge_set(lineage)
    tagged = (schema_tags.filter((F.col("tag_name") == PII_TAG) & (F.col("tag_value") == PII_VALUE))
              .select("catalog_name", "schema_name").distinct())
    personal = (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
                .distinct()
                .withColumn("catalog_name", name_part(F.col("node"), 1))
                .withColumn("schema_name", name_part(F.col("node"), 2))
                .join(tagged, ["catalog_name", "schema_name"], "left_semi")
                .select("node"))
    return nearest_sources(edges, personal).select(
        F.col("node").alias("table_full_name"), F.col("hops").cast("int").alias("hops"),
        F.col("source").alias("nearest_source"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood member.

    Edges are (u, v) with v < u here and below, so u is the larger neighbour of v.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "v")
    return edges.join(smallest.hint("merge"), "v", "left").select("u", F.coalesce("m", "v").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(smallest.hint("merge"), "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of undirected edges (u, v): the smallest node connected to it.

    Returns ``node`` and ``root``; a component's smallest node has no row.
    Every round's edges are checkpointed. The rounds end when one changes
    nothing, which the number of edges and the sum of their hashes tell.
    Joins are merge joins, as broadcast ones would gather nodes on the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.filter(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())
    seen = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state


def lineage_components(spark: SparkSession, lineage: DataFrame) -> DataFrame:
    """Weakly connected components: every table with the smallest name connected to it.

    ``component_size`` is the number of tables sharing the component.
    """
    ensure_checkpoint_dir(spark)
    pairs = edge_set(lineage).checkpoint()
    pointers = (smallest_reachable(pairs.select(F.col("src").alias("u"), F.col("dst").alias("v")))
                .withColumnRenamed("root", "component"))
    tables = (pairs.select(F.col("src").alias("node"))
              .unionByName(pairs.select(F.col("dst").alias("node")))
              .distinct())
    labelled = (tables.join(pointers, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labelled.join(sizes, "component")
            .select(F.col("node").alias("table_full_name"), "component", "component_size"))
