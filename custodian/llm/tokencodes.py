"""Token ids as files of directly addressable codes.

An id is split into chunks of eight bits, lowest first. Level 0 holds every
token's first chunk, level 1 the second chunk of those that need one, and so
on. A bitmap per level tells which chunks continue, and a rank directory holds
the number of set bits before every ``RANK_STEP``-th one. So the place of a
token's next chunk follows from one directory entry and a few bitmap bytes:
any token can be read without decoding its neighbours.

A file is one segment of consecutive documents, by ascending ``doc_id``:

======== ==========================================================
8 bytes  ``TOKCODE1``
3 x u64  documents, tokens, levels
i64 each document ids (the smallest value stands for a null id)
u64 each end of each document, in tokens from the segment's start
levels   u64 chunk count, chunks, bitmap, rank directory (u64 each)
1 byte   line feed
======== ==========================================================

Numbers are little-endian. Spark writes the files through its own commit
protocol, so that a lost executor leaves no half or double file, to any store
that it can reach. Their names sort in the order of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.encoder import Encoder
from custodian.llm.text import slices

MAGIC = b"TOKCODE1"
RANK_STEP = 512
NO_ID = -(1 << 63)
SEGMENT_TOKENS = 2_000_000
"""A segment is closed at the first document that brings it to this many tokens."""


def pack_segment(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment's bytes; ``ends`` are the documents' ends among ``ids``."""
    levels, rest = [], ids
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP),
                                                               dtype=np.uint64))]) if len(more) else np.zeros(1)
        levels += [np.uint64(len(rest)).tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(),
                   bits.tobytes(), ranks.astype("<u8").tobytes()]
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], "<u8").tobytes()
    return b"".join([MAGIC, head, doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), *levels])


class Segment:
    """Random access to the tokens of one file's content."""

    def __init__(self, content: bytes) -> None:
        if content[:8] != MAGIC:
            raise ValueError("not a token code file")
        at = 8

        def read(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, count, at)
            at += found.nbytes
            return found

        documents, self.tokens, levels = (int(x) for x in read("<u8", 3))
        self.doc_ids, self.ends = read("<i8", documents), read("<u8", documents).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            n = int(read("<u8", 1)[0])
            self.levels.append((read("u1", n), read("u1", -(-n // 8)), read("<u8", -(-n // RANK_STEP) + 1)))

    def token(self, i: int) -> int:
        """The id at place ``i``, from one chunk, bit and directory entry per level."""
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_STEP
            before = bits[block * RANK_STEP // 8:i >> 3]
            i = int(ranks[block]) + int(np.bitwise_count(before).sum()) + int(bits[i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
            shift += 8
        return value

    def all_tokens(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[more] |= ids << np.uint32(8)
            ids = level
        return ids


def encode(spec: str, end_id: int, segment_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(spec)
        names, sizes, parts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            content = pack_segment(np.concatenate(names), np.cumsum(np.concatenate(sizes)), np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["segment"])

        for rows, data, offsets in slices(batches):
            ids, bounds = encoder.encode(data, offsets)
            parts.append(np.insert(ids, bounds[1:], end_id).astype(np.uint32))
            names.append(rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
            sizes.append(np.diff(bounds) + 1)
            held += len(parts[-1])
            if held >= segment_tokens:
                yield close()
                names, sizes, parts, held = [], [], [], 0
        if names:
            yield close()
    return run


def write_token_codes(docs: DataFrame, path: str, spec: str, end_id: int = 1,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each and write the files to the new folder ``path``.

    ``spec`` is the content of a tokenizer file. Documents are in ascending
    order of ``doc_id``, null ids first and equal ids by text. A null or empty
    text is the end id alone; special tokens' strings count as ordinary text.
    Other columns are not stored.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode(spec, end_id, segment_tokens), "segment binary")
     .select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [int(np.frombuffer(x.as_buffer(), "<u8", 1, 16)[0]) for x in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(tokens, pa.int64())], names=["path", "tokens"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            segment = Segment(content.as_buffer())
            ids = segment.all_tokens().astype("<u4")
            starts = np.concatenate([[0], segment.ends[:-1]]).astype(np.int64)
            sums = [crc32(ids[a:b]) for a, b in zip(starts.tolist(), segment.ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(sums)), pa.array(segment.doc_ids, pa.int64(), mask=segment.doc_ids == NO_ID),
                 pa.array(starts), pa.array(segment.ends - starts), pa.array(sums, pa.int64())],
                names=["path", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    totals = (files.select("path", "content").mapInArrow(_totals, "path string, tokens long")
              .withColumn("part", F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long")))
    # A running sum over the files of each writing task, and one over the tasks.
    per_task = totals.groupBy("part").agg(F.sum("tokens").alias("held"))
    before = per_task.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("base"))
    in_task = Window.partitionBy("part").orderBy(F.length("path"), "path")
    starts = (totals.withColumn("inner", F.sum("tokens").over(in_task) - F.col("tokens"))
              .join(before, "part").select("path", (F.col("base") + F.col("inner")).alias("first")))
    rows = files.select("path", "content").mapInArrow(
        _documents, "path string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "path").select("doc_id", (F.col("first") + F.col("at")).alias("start"),
                                            "n_tokens", "ids_crc32")
