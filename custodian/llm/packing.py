"""Documents packed into training sequences by cutting-stock column generation.

A text longer than a sequence is cut into full sequences and a rest. The rests'
lengths, in classes of ``size / CLASSES`` tokens, are the demand of a
cutting-stock problem: which patterns (sets of lengths that fill a sequence) use
up all rests with the fewest sequences. Its linear program is solved over few
patterns, first over those that greedy knapsacks fill; a knapsack by dynamic
programming finds the pattern that would improve it most, until none would. Patterns that fill a sequence are used as often as
their rounded share, further knapsacks plan what that leaves, and each
pattern takes the documents of its classes by rank.

What no whole pattern takes is laid end to end and cut at the sequences' edges,
and its last part at powers of two, so it needs no padding.

The program sees one number per class, whatever the corpus holds; ranks and
running sums are per input partition first, then over partitions, so that
equally long copies do not meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.llm.encoder import Encoder
from custodian.llm.text import slices
from custodian.session import fresh_dir

CLASSES = 256
ROUNDS = 3000
"""Most patterns that are generated. More would only spare some texts a cut."""

PIECES = ("chunk long, piece long, doc_id long, start long, length long, doc_tokens long, class int, "
          "rank long, ids_crc32 long, ids binary")
SMALL = 100_000
"""Rows up to which a table is broadcast after it has been counted."""


def cut(spec: str, end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens of every document in pieces of at most ``size``, ranked within their class and partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk = Encoder.of(spec), TaskContext.get().partitionId()
        seen, made = np.zeros(CLASSES + 1, np.int64), 0
        for rows, data, offsets in slices(batches):
            ids, bounds = encoder.encode(data, offsets)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            tokens = np.diff(bounds) + 1
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(tokens[doc] - start, size)
            kind = -(-length * CLASSES // size)
            order = np.argsort(kind, kind="stable")
            rank = np.empty(len(kind), np.int64)
            groups = np.bincount(kind, minlength=CLASSES + 1)
            rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(groups) - groups, groups)
            rank += seen[kind]
            seen += groups
            at = np.concatenate([[0], np.cumsum(length)])
            parts = [ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), chunk, np.int64)), pa.array(np.arange(made, made + len(doc))),
                 rows.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
                 pa.array(kind.astype(np.int32)), pa.array(rank), pa.array([crc32(p) for p in parts], pa.int64()),
                 pa.array(parts, pa.binary())], names=[f.split()[0] for f in PIECES.split(", ")])
            made += len(doc)
    return run


def best_pattern(values: np.ndarray, empty: float = 0.0) -> tuple[float, np.ndarray]:
    """The most valuable use of ``CLASSES`` units; class c takes c units and is worth ``values[c]``.

    A unit may stay empty, which is worth ``empty`` and counts as class 0.
    """
    best, last = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1, int)
    for room in range(1, CLASSES + 1):
        worth = values[1:room + 1] + best[room - 1::-1]
        top = int(worth.argmax())
        last[room], best[room] = (top + 1, worth[top]) if worth[top] >= best[room - 1] + empty else (
            0, best[room - 1] + empty)
    pattern, room = np.zeros(CLASSES + 1), CLASSES
    while room:
        pattern[last[room]] += 1
        room -= max(1, last[room])
    return best[CLASSES], pattern


def patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns that fill a sequence and how often each is used, never beyond ``demand``."""
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    # The first basis: each class by itself. Its columns are the basis' inverse, too.
    columns = np.diag((CLASSES // kinds).astype(float))
    inverse, amount = np.diag(1 / np.diag(columns)), demand[kinds] / np.diag(columns)
    # Patterns of a good plan bring the program near its end, so that few are left to generate.
    known = np.array([pattern for pattern, _ in _leftover_patterns(demand)] or [np.zeros(CLASSES + 1)], float)
    for _ in range(ROUNDS):
        price = np.full(CLASSES + 1, -1.0)
        price[0], price[kinds] = 0, inverse.sum(axis=0)
        values = known @ price
        worth, pattern = values.max(), known[values.argmax()]
        if worth <= 1 + 1e-6:
            worth, pattern = best_pattern(price)
        entering = pattern[kinds]
        if worth <= 1 + 1e-6:
            break
        change = inverse @ entering
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = entering
    left, used = demand.astype(np.int64).copy(), []
    full = columns.round().T.astype(np.int64)
    full, amount = (x[full @ kinds == CLASSES] for x in (full, amount))
    whole = (amount + 1e-6).astype(np.int64)
    # Whole shares first, then once more where the pieces suffice, largest remainders first.
    for shares, order in ((whole, np.argsort(-amount, kind="stable")),
                          (np.ones_like(whole), np.argsort(whole - amount, kind="stable"))):
        for i in order:
            pattern = np.zeros(CLASSES + 1, np.int64)
            pattern[kinds] = full[i]
            held = pattern > 0
            times = min(int(shares[i]), int((left[held] // pattern[held]).min()))
            if times > 0:
                left -= times * pattern
                used.append((pattern, times))
    return used + _leftover_patterns(left)


def _leftover_patterns(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Full patterns for what rounding leaves: long pieces first, each pattern as often as it fits."""
    sizes, used = np.arange(CLASSES + 1), []
    never = -1e9
    values = np.where(left > 0, sizes * (1 + sizes / CLASSES), never)
    while (values > 0).any():
        worth, pattern = best_pattern(values, never)
        if worth < 0:
            break
        pattern = pattern.astype(np.int64)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        left = left - times * pattern
        used += [(pattern, times)] if times else []
        values[held & (left < np.maximum(pattern, 1))] = never
    return used


@dataclass
class Plan:
    """Ranks of each class that a pattern takes, and the number of planned sequences."""

    takes: list[tuple[int, int, int, int, int, int]]
    sequences: int


def plan(demand: np.ndarray) -> Plan:
    takes, taken, sequences = [], np.zeros(CLASSES + 1, np.int64), 0
    for pattern, times in patterns(demand):
        slot = 0
        for kind in np.flatnonzero(pattern):
            each = int(pattern[kind])
            takes.append((int(kind), int(taken[kind]), int(taken[kind]) + times * each, each, sequences, slot))
            taken[kind] += times * each
            slot += each
        sequences += times
    return Plan(takes, sequences)


def before_chunk(rows: DataFrame, amount: Column, *kind: str) -> DataFrame:
    """``before``: what all earlier chunks hold, by ``kind``. One row per chunk and kind."""
    held = rows.groupBy(*kind, "chunk").agg(amount.cast("long").alias("held"))
    earlier = Window.partitionBy(*kind).orderBy("chunk")
    return held.select(*kind, "chunk", (F.sum("held").over(earlier) - F.col("held")).alias("before"))


def edges(total: int, size: int) -> list[int]:
    """Starts of the last sequences, which have powers of two as lengths and hold ``total % size`` tokens."""
    at, rest, found = total - total % size, total % size, []
    while rest:
        found.append(at)
        length = 1 << (rest.bit_length() - 1)
        at, rest = at + length, rest - length
    return found


def split(size: int, last: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the pieces that lie across an edge between sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                begin, end = row["at"], row["at"] + row["length"]
                inner = {*range(begin - begin % size + size, end, size), *(e for e in last if begin < e < end)}
                points = [begin, *sorted(inner), end]
                for a, b in zip(points, points[1:]):
                    ids = row["ids"][4 * (a - begin):4 * (b - begin)]
                    out.append({"doc_id": row["doc_id"], "start": row["start"] + a - begin, "length": b - a,
                                "ids_crc32": crc32(ids), "doc_tokens": row["doc_tokens"], "at": a})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at")]))
    return run


def pack(docs: DataFrame, spec: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens, a power of two from 256.

    A document is its text's ids by the tokenizer file content ``spec`` and
    ``end_id``. Returns one row per piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Sequences are numbered from 0. One whose length
    is a power of two needs no padding; the others lack less than a hundredth.

    Null and empty texts are the end id alone. Repeated rows are packed each.
    Rows without ``doc_id`` are packed under a null id. An empty table gives no
    rows. Other columns are not used.
    """
    if size < CLASSES or size & (size - 1):
        raise ValueError(f"size must be a power of two, {CLASSES} at least")
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(cut(spec, end_id, size), PIECES).write.parquet(path))
    pieces = spark.read.schema(PIECES).parquet(path)
    light = pieces.drop("ids")

    demand = np.zeros(CLASSES + 1, np.int64)
    for kind, n in light.groupBy("class").count().collect():
        demand[kind] = n
    planned = plan(demand)
    takes = spark.createDataFrame(planned.takes, "class int, low long, high long, each long, first long, slot long")
    ranked = (light.join(before_chunk(light, F.count(F.lit(1)), "class"), ["class", "chunk"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("before"))
    # At most a row per class and pattern, whatever the corpus holds.
    placed = ranked.alias("r").join(F.broadcast(takes.alias("t")), F.expr(
        "r.class = t.class and r.rank >= t.low and r.rank < t.high"), "left").select(
        "r.*", F.expr("t.first + (r.rank - t.low) div t.each").alias("sequence_id"),
        F.expr("t.slot + (r.rank - t.low) % t.each").alias("slot"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    in_sequence = Window.partitionBy("sequence_id").orderBy("slot")
    whole = (placed.filter("sequence_id is not null")
             .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length")).select(columns))

    rest = placed.filter("sequence_id is null").drop("sequence_id", "slot", "class", "rank")
    in_chunk = Window.partitionBy("chunk").orderBy("piece")
    laid = (rest.join(before_chunk(rest, F.sum("length")), "chunk")
            .withColumn("at", F.col("before") + F.sum("length").over(in_chunk) - F.col("length")).drop("before"))
    laid_path = fresh_dir(spark, "laid")
    laid.write.parquet(laid_path)
    laid = spark.read.parquet(laid_path)
    total = laid.agg(F.sum("length")).first()[0] or 0
    last = edges(total, size)
    ends = F.array(*[F.lit(e).cast("long") for e in last]) if last else F.array().cast("array<long>")
    crossed = (F.expr(f"at div {size} < (at + length - 1) div {size}")
               | F.exists(ends, lambda e: (e > F.col("at")) & (e < F.col("at") + F.col("length"))))
    across = laid.filter(crossed)
    keys = across.select("chunk", "piece", "at")
    if across.count() <= SMALL:
        keys = F.broadcast(keys)
    parts = (pieces.join(keys, ["chunk", "piece"])
             .select("doc_id", "start", "length", "doc_tokens", "at", "ids")
             .mapInArrow(split(size, last), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, at long"))
    stream = parts.unionByName(laid.filter(~crossed).select(parts.columns))
    passed = F.filter(ends, lambda e: e <= F.col("at"))
    begin = F.when(F.size(passed) > 0, F.element_at(passed, -1)).otherwise(F.expr(f"at - at % {size}"))
    number = F.when(F.size(passed) > 0, F.lit(total // size) + F.size(passed) - 1).otherwise(F.expr(f"at div {size}"))
    cut_up = (stream.withColumn("sequence_id", number + F.lit(planned.sequences))
              .withColumn("offset", F.col("at") - begin).select(columns))
    return whole.unionByName(cut_up)
