"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share (1 / ``SCALE``) of the
hash range. Its size follows the length of the text, so a short text's
containment in a very long one can be estimated as well as the likeness of two
equally long ones, and the sketch of a union is the union of sketches. Texts of
a few words might keep nothing at all and then look alike, so the ``FLOOR``
smallest hashes always stay; that rule merges in the same way and adds nothing
to texts of more than some twenty words.

A fingerprint is the sketch as text: its 32-bit hashes in ascending order, eight
hexadecimal digits each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.llm.text import ALNUM, FOLD, buffers, find_words, slices

SCALE = 2
FLOOR = 8
SHINGLE_WORDS = 5
FULL = (1 << 32) - 1


def sketches(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted 32-bit hashes kept of every text."""
    words = find_words(FOLD[data], offsets, ALNUM)
    owner, hashes = words.shingles(SHINGLE_WORDS)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    text, value = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(FULL)).astype(np.uint32)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    kept = (value <= FULL // SCALE) | (np.arange(len(text)) - bounds[text] < FLOOR)
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    value = value[kept]
    return [value[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def to_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def merge(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    both = np.union1d(one, two)
    return both[(both <= FULL // SCALE) | (np.arange(len(both)) < FLOOR)]


def _common(one: np.ndarray, two: np.ndarray) -> tuple[int, int, int]:
    """Hashes kept of each sketch and of both, up to where both sketches are complete."""
    cut = min(FULL if len(s) < FLOOR else max(FULL // SCALE, int(s[-1])) for s in (one, two))
    one, two = one[:np.searchsorted(one, cut, "right")], two[:np.searchsorted(two, cut, "right")]
    if not len(one) or not len(two):
        return len(one), len(two), 0
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    return len(one), len(two), int((two[at] == one).sum())


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts; two texts without words are alike."""
    a, b, both = _common(one, two)
    return both / (a + b - both) if a + b else 1.0


def containment(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    a, _, both = _common(one, two)
    return both / a if a else 1.0


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        found = pa.array([to_text(s) for s in sketches(data, offsets)], pa.string())
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found], names=["doc_id", "fingerprint"])


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and fingerprint of every whole text; a text without words has an empty one.

    A null text counts as empty, repeated rows give repeated results and other
    columns are not used.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_fingerprints, "doc_id long, fingerprint string"))


def _deal(heads: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the partition of every row; each partition's first document also goes to the one before."""
    up = heads[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            part = np.clip(len(up) - 1 - np.searchsorted(up, ids), 0, None)
            head = np.flatnonzero(np.isin(ids, heads))
            for rows, parts, again in ((batch, part, False), (batch.take(pa.array(head)), (part[head] - 1) % len(up), True)):
                if rows.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts.astype(np.int32)), pa.array(np.full(rows.num_rows, again)),
                         rows.column("doc_id"), rows.column("text")], names=["part", "again", "doc_id", "text"])
    return run


EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, edited_in_own double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the document after it."""
    held: tuple[int | None, str, np.ndarray] | None = None
    for rows, data, offsets in slices(batches):
        again = rows.column("again").to_pylist()
        own = list(zip(rows.column("doc_id").to_pylist(), (t or "" for t in rows.column("text").to_pylist()),
                       sketches(data, offsets)))
        chain = ([held] if held else []) + own
        end = next((i for i, x in enumerate(again) if x), len(own)) + len(chain) - len(own)
        if end < len(chain):  # what follows is the next partition's first document
            yield _edited(chain[:end + 1])
            return
        yield _edited(chain)
        held = chain[-1]
    if held:
        yield _edited([held, held])


def _edited(chain: list[tuple[int | None, str, np.ndarray]]) -> pa.RecordBatch:
    texts = []
    for (_, text, _), (_, after, _) in zip(chain, chain[1:]):
        half = len(text) // 2
        texts.append(text[:len(text) - half] + after[:half])
    edited = [s for _, data, offsets in slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])]))
              for s in sketches(data, offsets)]
    columns = [[], [], [], [], [], [], [], []]
    for (doc, text, own), (_, _, after), new, changed in zip(chain, chain[1:], texts, edited):
        row = (doc, len(text), sha256(new.encode()).hexdigest(), to_text(own), to_text(changed),
               likeness(own, changed), likeness(own, after), containment(changed, own))
        for column, value in zip(columns, row):
            column.append(value)
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[f.split()[0] for f in EDITED.split(", ")])


def edit_sensitivity(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """How fingerprints answer to a text whose second half is exchanged.

    The last half of each text (rounded down, in code points) is replaced by as
    many first code points of the next document, or all if it has fewer; next
    goes by descending ``doc_id``, and the first follows the last. Compares the
    text's fingerprint with the edited text's and the next document's.

    A null text counts as empty. Equal ids follow each other by text, rows
    without an id come last, and a single row is its own next one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / partitions for i in range(1, partitions + 1)], 100 * partitions)
                     .alias("cuts"), F.max("doc_id").alias("top")).first()
    heads = np.array(sorted({*(cuts.cuts or []), cuts.top if cuts.top is not None else 0}, reverse=True), np.int64)
    return (texts.mapInArrow(_deal(heads), "part int, again boolean, doc_id long, text string")
            .repartitionById(len(heads), "part")
            .sortWithinPartitions("again", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(_compare, EDITED))
