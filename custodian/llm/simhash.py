"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the document's word shingles. Fingerprints that differ in few bits belong
together, also through others.

To find close pairs without comparing all, the 64 bits are cut into
``max_bits + SHARED`` blocks. Two fingerprints that differ in at most
``max_bits`` bits agree in ``SHARED`` blocks at least, so each choice of
``SHARED`` blocks is a join key, and the exact distance is checked within a key.

Copies are merged first: everything after the fingerprints works on distinct
ones. A key with many fingerprints is cut into tiles of bounded size that
together hold every pair. A tile returns a spanning forest of its links, never
all pairs.

All joins are merge joins. Fingerprints and keys grow with the corpus, and a
broadcast join would gather them on the driver first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.llm.text import FOLD, SPACES, find_words, slices
from custodian.operators.graph import smallest_reachable
from custodian.session import fresh_dir

SEED = 42
SHARED = 3
TILE = 4096
"""Most fingerprints of one key that are compared by one call; more are cut into tiles."""


def fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest as digest

        for rows, data, offsets in slices(batches):
            data = FOLD[data]
            words = find_words(data, offsets, ~SPACES)
            # Words with one blank between them, so that each shingle is a slice.
            space = SPACES[data]
            keep = ~space
            keep[:-1] |= space[:-1] & ~space[1:]
            raw = np.where(space, np.uint8(0x20), data)[keep].tobytes()
            moved = np.concatenate([[0], np.cumsum(keep)])
            starts, ends = moved[words.starts], moved[words.ends]
            counts = words.counts
            shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
            text = np.repeat(np.arange(len(counts)), shingles)
            first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.bounds[text]
            last = np.minimum(first + shingle_words, words.bounds[text + 1]) - 1
            hashes = np.array([digest(raw[s:e], SEED) for s, e in
                               zip(starts[first].tolist(), ends[last].tolist())], np.uint64)
            prints = np.zeros(len(counts), np.uint64)
            some = np.flatnonzero(shingles)
            if len(some):
                begins, half = (np.cumsum(shingles) - shingles)[some], shingles[some] // 2
                for bit in map(np.uint64, range(64)):  # one at a time, which takes a small part of the memory
                    over = np.add.reduceat((hashes >> bit) & np.uint64(1), begins) > half
                    prints[some] |= over.astype(np.uint64) << bit
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])
    return run


def block_masks(max_bits: int) -> list[int]:
    """For every choice of ``SHARED`` blocks, the mask of their bits, as a signed 64-bit number."""
    cuts = np.linspace(0, 64, max_bits + SHARED + 1).astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that is within reach, one for each value at most."""
    left = values
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            one, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), one), found
                reached = np.concatenate([reached, found])


def link(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each run of equal tiles; rows come sorted by tile."""
    few = 12

    def pairs(tile: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        cuts = np.concatenate([[0], np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1, [len(tile)]])
        sizes = np.diff(cuts)
        end = np.repeat(cuts[1:], sizes)
        found = []
        small = np.flatnonzero(np.repeat(sizes <= few, sizes))
        for step in range(1, few):
            small = small[small + step < end[small]]
            near = small[np.bitwise_count(value[small] ^ value[small + step]) <= max_bits]
            found.append((value[near], value[near + step]))
        for i in np.flatnonzero(sizes > few):
            found += _forest(value[cuts[i]:cuts[i + 1]], max_bits)
        u, v = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([held, new])
            ends = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1))
            cut = ends[-1] + 1 if len(ends) else 0
            if cut:
                yield pairs(rows[:cut, :4], rows[:cut, 4].view(np.uint64))
            held = rows[cut:]
        if len(held):
            yield pairs(held[:, :4], held[:, 4].view(np.uint64))
    return run


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints (column ``print``) that connect every close pair."""
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask"))
                      for i, m in enumerate(block_masks(max_bits))])
    keys = (distinct.select("print", F.explode(masks).alias("m"))
            .select("m.choice", F.col("print").bitwiseAND(F.col("m.mask")).alias("block"), "print"))
    shared = keys.groupBy("choice", "block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("print"), tiles)
    tiled = (keys.join(shared.hint("merge"), ["choice", "block"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
             .select("choice", "block", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "print"))
    tile = ["choice", "block", "low", "high"]
    return (tiled.repartition(*tile).sortWithinPartitions(*tile, "print")
            .mapInArrow(link(max_bits), "u long, v long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's fingerprint and the smallest ``doc_id`` that links reach.

    Words are what ASCII white space separates, with A-Z lower-cased; shingles
    are ``shingle_words`` words joined by blanks, repeats included, and a text
    with fewer words is one shingle. Returns ``doc_id``, ``print`` (the
    fingerprint as a signed 64-bit number) and ``component_id``.

    A null or empty text has fingerprint zero and is linked like any other.
    Repeated rows give repeated results. Rows without ``doc_id`` are returned
    too; they link others, and a component without any id has a null
    ``component_id``. Other columns are not used.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(fingerprints(shingle_words), "doc_id long, print long").write.parquet(path))
    prints = spark.read.parquet(path)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(close_links(first.select("print"), max_bits))
    labelled = (first.join(roots.withColumnRenamed("node", "print").hint("merge"), "print", "left")
                .withColumn("root", F.coalesce("root", "print")))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest.hint("merge"), "root").select("print", "component_id")
    return (prints.join(components.hint("merge"), "print")
            .select("doc_id", "print", "component_id"))
