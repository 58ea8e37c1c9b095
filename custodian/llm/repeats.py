"""Passages that stand in more than one place of a corpus, found with sparse suffix arrays.

1. A suffix is a position of a text and all that follows. Only suffixes at
   content-selected positions are kept: the smallest hash of ``GRAM``
   consecutive words within every stretch of ``min_words`` words. Equal
   passages select equal positions, and none of ``min_words`` words is without.
2. The kept suffixes are sorted by their first words. Neighbours in that order
   that begin alike are matches.
3. Each match is extended left and right: every passage of ``min_words`` words
   around a matched position is sorted and compared with its neighbours in the
   same way. What repeats is joined to the longest possible spans.

No pair of documents is ever formed: a passage with a million copies costs a
million rows, each compared with its neighbour. Work and memory of a task
follow the length of one text, not the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.llm.text import ALNUM, FOLD, Words, find_words, ragged, slices

GRAM = 8
PLACE = "key long, doc_id long, at long"
MATCH = "doc_id long, at long, first_doc_id long, first_at long"
SPANS = ("doc_id long, start_word long, n_words long, first_doc_id long, first_start_word long, "
         "is_first boolean")


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` consecutive values, in log(size) passes."""
    done, out = 1, values
    while 2 * done <= size:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[:len(values) - size + 1], out[size - done:]) if size > done else out


def selected(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the sparse suffixes and the hashes of their first words."""
    span = min_words - GRAM + 1
    first, grams = words.windows(GRAM)
    if len(first) < span:
        return first[:0], grams[:0]
    low = _slide(grams, span, np.minimum)
    low[first[span - 1:] - first[:len(low)] != span - 1] = 0  # a stretch across two texts
    reach = np.concatenate([np.zeros(span - 1, low.dtype), low, np.zeros(span - 1, low.dtype)])
    keep = _slide(reach, span, np.maximum) == grams
    return first[keep], grams[keep]


def _rows(schema: pa.Schema | None, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def suffixes(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            words = find_words(FOLD[data], offsets, ALNUM)
            first, keys = selected(words, min_words)
            text = np.searchsorted(words.bounds, first, side="right") - 1
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            yield _rows(None, key=keys.view(np.int64), doc_id=ids[text].astype(np.int64),
                        at=first - words.bounds[text])
    return run


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and place: those whose neighbour has the same key, with the key's first place."""
    held, before = np.zeros((3, 0), np.int64), np.zeros((3, 0), np.int64)

    def compare(rows: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
        nonlocal before
        n, known = rows.shape[1], before.shape[1]
        run = np.concatenate([before, rows, following], axis=1)
        same = run[0, 1:] == run[0, :-1]
        begins = np.concatenate([[True], ~same])
        head = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
        repeat = (np.concatenate([[False], same]) | np.concatenate([same, [False]]))[known:known + n]
        first = run[:, head[known:known + n]]
        before = first[:, -1:]
        return _rows(None, doc_id=rows[1, repeat], at=rows[2, repeat],
                     first_doc_id=first[1, repeat], first_at=first[2, repeat])

    for batch in batches:
        new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        # Rows that repeat a document give the same place again.
        other = (new[:, 1:] != new[:, :-1]).any(axis=0)
        new = new[:, np.concatenate([(new[:, :1] != held).any(axis=0) if held.shape[1] else np.ones(min(1, new.shape[1]), bool), other])]
        if not new.shape[1]:
            continue
        rows = np.concatenate([held, new[:, :-1]], axis=1)
        if rows.shape[1]:
            yield compare(rows, new[:, -1:])
        held = new[:, -1:]
    if held.shape[1]:
        yield compare(held, np.zeros((3, 0), np.int64))


def around(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every passage of ``min_words`` words that holds a matched position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            words = find_words(FOLD[data], offsets, ALNUM)
            first, keys = words.windows(min_words)
            text = np.searchsorted(words.bounds, first, side="right") - 1
            places = rows.column("places")
            owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            at = words.bounds[owner] + places.flatten().to_numpy(zero_copy_only=False)
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, np.maximum(at + GRAM - min_words, words.bounds[owner]), 1)
            np.add.at(marks, at + 1, -1)
            held = np.cumsum(marks)[first] > 0
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)[text[held]]
            yield _rows(None, key=keys[held].view(np.int64), doc_id=ids,
                        at=first[held] - words.bounds[text[held]])
    return run


def joined(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Overlapping passages of one document that come from one first place, as a single span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros((4, 0), np.int64)
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([tail, new], axis=1)
            ends = _breaks(rows)
            cut = ends[-1] if len(ends) else 0
            if cut:
                yield _spans(rows[:, :cut], min_words)
            tail = rows[:, cut:]
        if tail.shape[1]:
            yield _spans(tail, min_words)
    return run


def _breaks(rows: np.ndarray) -> np.ndarray:
    """Where a row does not continue the one before it, in its document and in the first place."""
    doc, at, source, origin = rows
    go_on = ((doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + 1)
             & (source[1:] == source[:-1]) & (origin[1:] - origin[:-1] == 1))
    return np.flatnonzero(~go_on) + 1


def _spans(rows: np.ndarray, min_words: int) -> pa.RecordBatch:
    starts = np.concatenate([[0], _breaks(rows)])
    ends = np.concatenate([starts[1:], [rows.shape[1]]]) - 1
    doc, at, source, origin = rows[:, starts]
    return _rows(None, doc_id=doc, start_word=at, n_words=rows[1, ends] - at + min_words,
                 first_doc_id=source, first_start_word=origin, is_first=(doc == source) & (at == origin))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Spans of at least ``min_words`` words that stand in several places of the corpus.

    One row per span: its document, first word and length in words (runs of
    digits, letters and characters beyond ASCII, A-Z lower-cased), and the
    first place of the same words by ``doc_id`` and position; ``is_first``
    marks that first place itself. Deleting the rows that are not first leaves
    each passage once. A document without repeated passages has no row.

    Null and short texts have no passages. Rows without ``doc_id`` cannot be
    reported and are left out. Rows that repeat one ``doc_id`` with one text
    count once; several texts under one id are taken as given. Other columns
    are not used.
    """
    if min_words < 2 * GRAM:
        raise ValueError(f"min_words must be at least {2 * GRAM}")
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matches(places: DataFrame) -> DataFrame:
        return (places.repartition("key").sortWithinPartitions("key", "doc_id", "at")
                .mapInArrow(neighbours, MATCH))

    seeds = (matches(texts.mapInArrow(suffixes(min_words), PLACE))
             .groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    windows = (texts.join(seeds, "doc_id").select("doc_id", "text", "places")
               .mapInArrow(around(min_words), PLACE))
    found = matches(windows).filter("not (doc_id = first_doc_id and at < first_at)")
    return (found.repartition("doc_id").sortWithinPartitions("doc_id", "at")
            .mapInArrow(joined(min_words), SPANS))
