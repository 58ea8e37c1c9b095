"""The order in which tables can be rebuilt, with circular dependencies named.

Tables that feed each other in a circle are rebuilt together. They are the
strongly connected components of the lineage graph, found in rounds:

1. Tables that nothing feeds, or that feed nothing, are in no circle and are
   set aside, again and again.
2. Every table that remains takes the smallest name among those that lead to
   it. The tables that lead back to that name form its circle.
3. Found circles leave the graph, and the rest goes on with step 1.

Then each circle counts as one table, and stages are dealt out from the tables
that nothing feeds onwards. Every round is a few joins over the edges, and its
result is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.operators.graph import edge_set
from custodian.session import ensure_checkpoint_dir


def _trim(edges: DataFrame) -> DataFrame:
    """The edges (src, dst) that may lie on a circle or between two."""
    held = edges.count()
    while held:
        edges = (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                 .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                 .select("src", "dst").checkpoint())
        left = edges.count()
        if left == held:
            break
        held = left
    return edges


def _least_ancestor(edges: DataFrame) -> DataFrame:
    """For every node of trimmed edges, the smallest name among itself and all nodes that lead to it."""
    nodes = edges.select(F.col("dst").alias("node")).unionByName(edges.select(F.col("src").alias("node"))).distinct()
    found = nodes.select("node", F.col("node").alias("least")).checkpoint()
    changed = found
    while not changed.isEmpty():
        offered = (changed.join(edges, changed.node == edges.src).groupBy("dst").agg(F.min("least").alias("offer")))
        new = (found.join(offered, found.node == offered.dst, "left")
               .select("node", F.least("least", "offer").alias("least"), F.coalesce(F.col("offer") < F.col("least"), F.lit(False)).alias("moved"))
               .checkpoint())
        found, changed = new.select("node", "least"), new.filter("moved").select("node", "least")
    return found


def _leading_back(edges: DataFrame, least: DataFrame) -> DataFrame:
    """(node, circle): nodes from which a path leads back to their smallest ancestor, all under that name."""
    inside = (edges.join(least.select(F.col("node").alias("src"), F.col("least").alias("circle")), "src")
              .join(least.select(F.col("node").alias("dst"), F.col("least").alias("circle")), ["dst", "circle"])
              .select("src", "dst", "circle").checkpoint())
    level = least.filter("node = least").select("node", F.col("least").alias("circle")).checkpoint()
    found = level
    while not level.isEmpty():
        level = (inside.join(level.select(F.col("node").alias("dst")), "dst", "left_semi")
                 .select(F.col("src").alias("node"), "circle").distinct()
                 .join(found, "node", "left_anti").checkpoint())
        found = found.unionByName(level)
    return found.checkpoint()


def circles(edges: DataFrame) -> DataFrame:
    """(node, circle): every node of edges (src, dst) that lies in a circle with another one."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _trim(edges.filter("src != dst").select("src", "dst").checkpoint())
    parts = []
    while not edges.isEmpty():
        part = _leading_back(edges, _least_ancestor(edges))
        parts.append(part)
        gone = part.select("node")
        edges = _trim(edges.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
                      .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst").checkpoint())
    if not parts:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("circle"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    shared = found.groupBy("circle").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return found.join(shared, "circle", "left_semi").select("node", "circle")


def rebuild_order(lineage: DataFrame) -> DataFrame:
    """Per table of the lineage graph: the stage to rebuild it in, and the circle it is in, if any.

    A stage can begin when those before it are done. A circle goes by its
    smallest table name; tables that stand alone have none, even if they feed
    themselves.
    """
    ensure_checkpoint_dir(lineage.sparkSession)
    edges = edge_set(lineage).checkpoint()
    found = circles(edges)
    tables = (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
              .join(found, "node", "left").withColumn("unit", F.coalesce("circle", "node")).checkpoint())
    unit = tables.select("node", "unit")
    waiting = (edges.join(unit.toDF("src", "before"), "src").join(unit.toDF("dst", "after"), "dst")
               .filter("before != after").select("before", "after").distinct().checkpoint())
    units = tables.select("unit").distinct()
    stages = []
    while True:
        ready = (units.join(waiting.select(F.col("after").alias("unit")).distinct(), "unit", "left_anti")
                 .checkpoint())
        stages.append(ready.withColumn("stage", F.lit(len(stages) + 1)))
        units = units.join(ready, "unit", "left_anti").checkpoint()
        if units.isEmpty():
            break
        waiting = waiting.join(ready.withColumnRenamed("unit", "before"), "before", "left_anti").checkpoint()
    order = stages[0]
    for stage in stages[1:]:
        order = order.unionByName(stage)
    sizes = tables.groupBy("unit").agg(F.count(F.lit(1)).alias("circle_size"))
    return (tables.join(order, "unit").join(sizes, "unit")
            .select(F.col("node").alias("table_full_name"), "stage", "circle", "circle_size"))
