"""Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is a leaf. Within each tree (one per value of a column) leaves stand
in order, every two consecutive nodes become their parent's digest, and what
remains is the tree's subroot. The subroots, in order, make one more tree, whose
top is the root of the dataset. A row is proven by its siblings, the digests
beside its way to the root.

Nodes carry the interval of leaf ranks that they cover. Levels are worked on
in buckets of ``BUCKET_LEVELS``: the nodes below one ancestor of the next
bucket are grouped, the levels between are built there, and a leaf's ancestors
are the nodes that contain its interval. What a parent's interval holds besides
the child's own are the siblings. A join by the containing ancestor attaches
the siblings of the next bucket. So a group holds at most ``2**BUCKET_LEVELS``
digests, however many rows share a tree, and the number of joins grows with
the logarithm of the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.llm.text import quoted
from custodian.session import fresh_dir

BUCKET_LEVELS = 8
"""A group holds up to two to this power digests."""
WIDTH = 1 << BUCKET_LEVELS

LEVELS = f"""aggregate(slice(sequence(1, {BUCKET_LEVELS}), 1, steps), array(nodes), (levels, l) -> concat(levels, array(
    transform(sequence(0, (size(element_at(levels, -1)) - 1) div 2), i -> named_struct(
        'lo', element_at(levels, -1)[2 * i].lo,
        'hi', coalesce(get(element_at(levels, -1), 2 * i + 1), element_at(levels, -1)[2 * i]).hi,
        'digest', sha2(concat(element_at(levels, -1)[2 * i].digest,
                              coalesce(get(element_at(levels, -1), 2 * i + 1).digest, '')), 256))))))"""
"""All nodes between a bucket's lowest level and the next bucket's, level by level."""

OWN = "levels[l][shiftright(i, l)]"
COVERED = "slice(levels[l], 2 * shiftright(i, l + 1) + 1, 2)"
SIBLINGS = f"""transform(members, (member, i) -> named_struct('member', member, 'path',
    transform(slice(sequence(0, {BUCKET_LEVELS - 1}), 1, steps), l -> named_struct(
        'before', array_join(transform(filter({COVERED}, s -> s.hi <= {OWN}.lo), s -> s.digest), ''),
        'after', array_join(transform(filter({COVERED}, s -> s.lo >= {OWN}.hi), s -> s.digest), '')))))"""
"""Per level, the siblings left and right of the node that contains a member: its parent's interval without its own."""


def digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of several values: each as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
             for c in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings, from the leaf to the root, left to right on each level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves (``tree``, ``rank_by``, ``digest``, ``row``) of every tree, and state its ``height``.

    Rows are dealt by ranges of tree and order, so a tree may span many tasks.
    A leaf's place is its line in the task and the number of the tree's leaves in earlier tasks.
    """
    spark = leaves.sparkSession
    order = ["tree", "rank_by", "digest", "spread"]
    path = fresh_dir(spark, "manifest-leaves")
    # Equal rows are interchangeable; the last column lets a range end among them.
    (leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .select("tree", "digest", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
     .write.parquet(path))
    lines = spark.read.parquet(path)
    # One row per task and tree.
    parts = lines.groupBy("tree", "part").agg(F.min("line").alias("begin"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    size = F.sum("held").over(tree)
    starts = parts.select("tree", "part", (F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("begin")).alias("shift"),
                          F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    place = F.col("line") + F.col("shift")
    return (lines.join(starts, ["tree", "part"])
            .select("tree", "height", place.alias("lo"), (place + 1).alias("hi"), "digest", "row"))


def _climb(nodes: DataFrame, bucket: int, buckets: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """From the nodes at the foot of a bucket of levels: each one's ``path`` to the root, ``subroot`` and ``root``.

    ``crown`` gives the same for the tops of all trees.
    """
    width = WIDTH ** (bucket + 1)
    steps = F.greatest(F.lit(0), F.least(F.lit(BUCKET_LEVELS), F.col("height") - bucket * BUCKET_LEVELS))
    blocks = (nodes.groupBy("tree", "height", F.floor(F.col("lo") / width).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "row"))).alias("members"))
              .withColumn("nodes", F.transform("members", lambda m: F.struct(m.lo, m.hi, m.digest)))
              .withColumn("steps", steps).withColumn("levels", F.expr(LEVELS)))
    own = (blocks.select("tree", "block", F.explode(F.expr(SIBLINGS)).alias("found"))
           .select("tree", "block", "found.member.*", F.col("found.path").alias("near")))
    tops = (blocks.select("tree", "height", F.element_at("levels", -1)[0].alias("top"))
            .select("tree", "height", "top.*", F.lit(None).cast("int").alias("row")))
    above = crown(tops) if bucket + 1 == buckets else _climb(tops, bucket + 1, buckets, crown)
    above = above.select("tree", F.floor(F.col("lo") / width).alias("block"), "path", "subroot", "root")
    return own.join(above, ["tree", "block"]).select(
        "tree", "lo", "digest", "row", F.concat("near", "path").alias("path"), "subroot", "root")


def _forest(leaves: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ranked = _ranked(leaves)
    highest = ranked.agg(F.max("height")).first()[0] or 0
    return _climb(ranked, 0, max(1, -(-highest // BUCKET_LEVELS)), crown)


def _no_siblings() -> Column:
    return F.array().cast("array<struct<before: string, after: string>>")


def _root(tops: DataFrame) -> DataFrame:
    """The tree over all subroots: a leaf is a subroot, its tree the whole dataset."""
    end = lambda top: top.select("tree", "lo", _no_siblings().alias("path"), F.lit(None).cast("string").alias("subroot"),
                                 F.col("digest").alias("root"))
    found = _forest(tops.select(F.lit("").alias("tree"), F.col("tree").alias("rank_by"), "digest",
                                F.struct("tree").alias("row")), end)
    return found.select("row.tree", F.lit(0).alias("lo"), "path", F.col("digest").alias("subroot"), "root")


def prove(rows: DataFrame, leaf: str, tree: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row with its proof: ``order``, ``tree``, ``leaf`` and the columns ``keep``, then ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with the row's digest (see ``digest``), ``tree``
    the one whose values make a tree each, and ``order`` the one that leaves
    ascend by. ``path`` lists, from the leaf up, the siblings ``before`` and
    ``after`` the row's node, joined; they are empty where it has none.
    ``fold(leaf, path)`` gives ``root`` if neither was altered.

    A null ``tree`` is a tree of its own and comes first, like null in
    ``order``; trees are in the order of their names' bytes. Rows of equal
    ``order`` go by their digest, so the root does not depend on how rows are
    stored, and repeated rows are leaves each. An empty table gives no rows.
    Other columns, whatever their names, are not used.
    """
    names = list(dict.fromkeys([order, tree, leaf, *keep]))
    # Texts are hashed once, before rows are sorted.
    path = fresh_dir(rows.sparkSession, "manifest-digests")
    named = F.coalesce(F.concat(F.lit("="), F.col(quoted(tree)).cast("string")), F.lit(""))
    (rows.select(named.alias("tree"), F.col(quoted(order)).alias("rank_by"), F.col(quoted(leaf)).alias("digest"),
                 F.struct(*[F.col(quoted(c)) for c in names]).alias("row")).write.parquet(path))
    found = _forest(rows.sparkSession.read.parquet(path), _root)
    return found.select("row.*", "subroot", "root", "path")
