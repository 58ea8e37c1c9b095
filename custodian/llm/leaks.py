"""Benchmark text inside training documents, found with suffix arrays of the training text.

Every task sorts the suffixes of its share of the documents (a shard) by their
first words and binary-searches each suffix of the benchmark items in it. All
places where a search hits are kept and joined along the text to the longest
verbatim matches. A suffix is only sorted if it begins with words that occur in
the benchmark, since no search can hit another one.

The benchmark goes to the tasks in blocks of at most ``block_words`` words. If
there are several, each searches all documents and writes what it finds to the
shared folder before the next one is loaded, so the benchmark's size is not
limited. Results are joined by a key that every row of the documents gets first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.llm.text import ALNUM, FOLD, buffers, find_words, ragged, slices
from custodian.session import fresh_dir

FOUND = ("{key} long, n_words long, "
         "matches array<struct<start:long,n_words:long,item_id:string,item_start:long>>")
MATCH_TYPE = pa.struct([("start", pa.int64()), ("n_words", pa.int64()),
                        ("item_id", pa.string()), ("item_start", pa.int64())])


class TestSuffixes:
    """The benchmark's suffixes, each cut to the ``window`` words that a match needs."""

    def __init__(self, ids: list[str], texts: list[str], window: int) -> None:
        data, offsets = buffers(pa.array(texts, pa.string()))
        words = find_words(FOLD[data], offsets, ALNUM)
        counts = words.counts
        self.ids, self.window = ids, window
        self.vocabulary = np.unique(words.hashes)
        number = np.searchsorted(self.vocabulary, words.hashes) + 1
        room = np.minimum(counts, window)
        begins = np.maximum(counts - window + 1, np.minimum(counts, 1))
        self.item = np.repeat(np.arange(len(ids)), begins)
        self.at = ragged(np.zeros(len(ids), np.int64), begins)
        self.length = room[self.item]
        self.shortest = int(room[room > 0].min()) if (room > 0).any() else window
        rows = suffix_rows(number, words.bounds[self.item] + self.at,
                           words.bounds[self.item] + self.at + self.length, window)
        self.low, self.high = as_keys(rows), as_keys(np.where(rows == 0, 0xFFFFFFFF, rows))


def suffix_rows(number: np.ndarray, at: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """The first ``window`` word numbers of each suffix; 0 beyond its end."""
    places = at[:, None] + np.arange(window)
    held = places < end[:, None]
    return np.where(held, number[np.where(held, places, 0)], 0) if len(number) else np.zeros((0, window), np.int64)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows as byte strings that sort as the rows do."""
    flat = np.ascontiguousarray(rows.astype(">u4"))
    return flat.view(f"S{4 * rows.shape[1]}").ravel() if len(rows) else np.zeros(0, "S4")


def search(test: TestSuffixes, key: str = "doc_id") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            words = find_words(FOLD[data], offsets, ALNUM)
            place = np.searchsorted(test.vocabulary, words.hashes)
            known = place < len(test.vocabulary)
            known[known] = test.vocabulary[place[known]] == words.hashes[known]
            number = np.where(known, place + 1, 0)
            owner = words.text_of()
            ends = words.bounds[owner + 1]
            stops = np.append(np.flatnonzero(~known), len(known))
            reach = np.minimum(stops[np.searchsorted(stops, np.arange(len(known)))], ends)
            at = np.flatnonzero(reach - np.arange(len(known)) >= test.shortest)
            keys = as_keys(suffix_rows(number, at, ends[at], test.window))
            order = np.argsort(keys, kind="stable")
            array = keys[order]
            low = np.searchsorted(array, test.low, side="left")
            hits = np.maximum(np.searchsorted(array, test.high, side="right") - low, 0)
            suffix = np.repeat(np.arange(len(hits)), hits)
            yield _documents(rows, words.bounds, at[order[ragged(low, hits)]], suffix, test, key)
    return run


def _documents(rows: pa.RecordBatch, bounds: np.ndarray, at: np.ndarray, suffix: np.ndarray,
               test: TestSuffixes, key: str) -> pa.RecordBatch:
    """Join hits that go on in document and item alike; one row per document."""
    item, start, length = test.item[suffix], test.at[suffix], test.length[suffix]
    text = np.searchsorted(bounds, at, side="right") - 1
    order = np.lexsort((at, at - start, item, text))
    item, start, length, at, text = (x[order] for x in (item, start, length, at, text))
    new = np.ones(len(at), bool)
    new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
               | (at[1:] != at[:-1] + 1) | (start[1:] != start[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    spans = pa.StructArray.from_arrays(
        [pa.array(at[first] - bounds[text[first]], pa.int64()),
         pa.array(at[last] - at[first] + length[last], pa.int64()),
         pa.array([test.ids[i] for i in item[first].tolist()], pa.string()),
         pa.array(start[first], pa.int64())], fields=list(MATCH_TYPE))
    places = np.searchsorted(text[first], np.arange(len(bounds)))
    return pa.RecordBatch.from_arrays(
        [rows.column(key), pa.array(np.diff(bounds), pa.int64()),
         pa.ListArray.from_arrays(pa.array(places, pa.int32()), spans)],
        names=[key, "n_words", "matches"])


def blocks(items: DataFrame, block_words: int) -> Iterator[tuple[list[str], list[str]]]:
    """The items in runs of at most ``block_words`` words, or a single longer item."""
    ids, texts, held = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size = len(row.text or "") // 2 + 1
        if ids and held + size > block_words:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        held += size
    yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """The longest verbatim matches of benchmark items in every document.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A match is at least ``window`` words long, or a whole item
    that has fewer. One row per document: ``doc_id``, ``n_words`` and
    ``matches`` with the first word in the document, the length, the item and
    the first word in the item.

    A null or empty text has no words and no matches, a null or empty item
    matches nothing. Repeated rows give repeated results. An item without an id
    matches under a null id. Other columns are not used.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = blocks(items, block_words)
    first, second = next(parts), next(parts, None)
    if second is None:
        return texts.mapInArrow(search(TestSuffixes(*first, window)), FOUND.format(key="doc_id"))
    spark = docs.sparkSession
    # Written, as the keys would not be sure to be the same in another run over the documents.
    keyed, found = fresh_dir(spark, "leak-documents"), fresh_dir(spark, "leaks")
    texts.withColumn("row", F.monotonically_increasing_id()).write.parquet(keyed)
    texts = spark.read.parquet(keyed)
    for i, block in enumerate(chain([first, second], parts)):
        (texts.select("row", "text").mapInArrow(search(TestSuffixes(*block, window), "row"), FOUND.format(key="row"))
         .withColumn("block", F.lit(i)).write.mode("append").parquet(found))
    in_order = F.array_sort(F.collect_list(F.struct("block", "matches")))
    joined = (spark.read.parquet(found).groupBy("row")
              .agg(F.max("n_words").alias("n_words"), F.flatten(in_order["matches"]).alias("matches")))
    return texts.select("row", "doc_id").join(joined, "row").drop("row")


def leak_summary(found: DataFrame) -> DataFrame:
    """Per document: words inside any match, items matched, and whether there are any."""
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total")),
        lambda seen, m: F.struct(
            F.greatest(seen.reach, m.start + m.n_words).alias("reach"),
            (seen.total + F.greatest(F.lit(0).cast("long"), m.start + m.n_words - F.greatest(seen.reach, m.start)))
            .alias("total")),
        lambda seen: seen.total)
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id), F.isnotnull)))
    return (found.withColumn("n_hit", covered).withColumn("items", items)
            .withColumn("contaminated", F.col("n_hit") > 0))
