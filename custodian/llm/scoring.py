"""Log probabilities of whole texts under a language model learned from the corpus.

All texts are encoded once and stored in chunks. From the chunks of the
training texts come the counts of ids and of neighbouring ids, and the training
of the attention model on all of them: each task trains on its own texts, a
share in each round, and the mean of all tasks' weights is where the next round
begins. Then every text is scored.

Beside it stands a plain word model. Each chunk asks for the corpus counts of
its distinct words. Requests are dealt by ranges of word hashes, so a word that
every text holds is one entry per chunk there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.llm.attention import CLASSES, Model, class_pairs, from_vector, id_classes, to_vector
from custodian.llm.encoder import Encoder
from custodian.llm.sums import Batches, batch_sum, tree_sum
from custodian.llm.text import FOLD, SPACES, find_words, release_memory, slices
from custodian.session import fresh_dir

CHUNK_BYTES = 2_000_000
"""A chunk is closed at the first slice of texts that brings it to this size."""
BUCKET_WORDS = 2_000_000
"""About how many requests for word counts are answered together."""
ROUNDS = 4
"""The model trains on one in so many training texts in each round, others each time, so on each of them once."""
END_OF_TEXT = np.uint64(1)
"""Stands for the hash of the token that ends a text."""

CHUNK = ("chunk long, doc_id array<long>, held_out array<boolean>, ids binary, id_ends array<long>, "
         "words binary, word_ends array<long>, keys binary, counts binary")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _batch(schema: str, *columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=[field.split()[0] for field in schema.split(", ")])


def _numbers(value: pa.Scalar, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _list(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def encode(spec: str) -> Callable[[Batches], Batches]:
    """Texts as token ids and as numbers of the chunk's distinct words, with these words' hashes and training counts."""
    def run(batches: Batches) -> Batches:
        encoder = Encoder.of(spec)
        end_id = encoder.tokenizer.get_vocab_size()
        kind = np.uint16 if end_id < 1 << 16 else np.uint32
        number = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        size = 0

        def close() -> pa.RecordBatch:
            docs, out, ids, id_counts, words, word_counts = (np.concatenate(x) for x in zip(*held))
            codes, keys = pd.factorize(words)
            order = np.argsort(keys)
            place = np.empty(len(keys), np.uint32)
            place[order] = np.arange(len(keys))
            counts = np.bincount(codes[~np.repeat(out, word_counts)], minlength=len(keys))[order]
            return _batch(CHUNK, [number], [[None if np.isnan(d) else int(d) for d in docs] if docs.dtype == float else docs],
                          [out], [ids.astype(kind).tobytes()], [np.cumsum(id_counts)], [place[codes].tobytes()],
                          [np.cumsum(word_counts)], [keys[order].tobytes()], [counts.astype(np.uint32).tobytes()])

        for rows, data, offsets in slices(batches):
            ids, bounds = encoder.encode(data, offsets)
            words = find_words(FOLD[data], offsets, ~SPACES)
            held.append((rows.column("doc_id").to_numpy(zero_copy_only=False),
                         rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool),
                         np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1,
                         np.insert(words.hashes, words.bounds[1:], END_OF_TEXT), words.counts + 1))
            size += len(data)
            if size >= CHUNK_BYTES:
                yield close()
                held, size, number = [], 0, number + 1
        if held:
            yield close()
        held = []
        release_memory()
    return run


# Counts of words

def requests(buckets: int) -> Callable[[Batches], Batches]:
    """Each chunk's words and counts, cut at equal ranges of hashes."""
    cuts = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for chunk, keys, counts in zip(*(batch.column(c) for c in ("chunk", "keys", "counts"))):
                keys, counts = _numbers(keys, np.uint64), _numbers(counts)
                at = np.searchsorted(keys, cuts)
                parts = [(b, k, c) for b, (k, c) in enumerate(zip(np.split(keys, at), np.split(counts, at))) if len(k)]
                yield _batch("bucket long, chunk long, keys binary, counts binary", [b for b, _, _ in parts],
                             [chunk.as_py()] * len(parts), [k.tobytes() for _, k, _ in parts], [c.tobytes() for _, _, c in parts])
    return run


def answers(table: pa.Table) -> pa.Table:
    """The corpus counts of all words that chunks ask for, and on one row how many words and tokens these are."""
    keys = [_numbers(k, np.uint64) for k in table.column("keys")]
    codes, found = pd.factorize(np.concatenate(keys))
    counts = np.concatenate([_numbers(c) for c in table.column("counts")])
    totals = np.bincount(codes, counts, len(found)).astype(np.int64)
    own = np.split(totals[codes], np.cumsum([len(k) for k in keys])[:-1])
    once = lambda value: [int(value)] + [0] * (len(keys) - 1)
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "totals": [t.tobytes() for t in own],
                     "words": once((totals > 0).sum()), "tokens": once(totals.sum())})


# The attention model

def stored_ids(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a chunk and where each text's end; the end tells how many bytes an id takes."""
    ends = _list(row["id_ends"])
    return _numbers(row["ids"], np.dtype(f"u{len(row['ids'].as_buffer()) // int(ends[-1])}")), ends


def training_texts(row: dict[str, pa.Scalar], share: int = 1, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and ends of a chunk's training texts, or of one in ``share`` of them."""
    (ids, ends), out = stored_ids(row), _list(row["held_out"]).astype(bool)
    mine = ~out & ((np.arange(len(ends)) + row["chunk"].as_py()) % share == turn)
    lengths = np.diff(ends, prepend=0)
    return ids[np.repeat(mine, lengths)], np.cumsum(lengths[mine])


def rows_of(batches: Batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def count_pairs(classes: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total = np.zeros(CLASSES ** 2, np.int64)
        for row in rows_of(batches):
            ids, _ = training_texts(row)
            pairs, counts = np.unique(class_pairs(classes[ids]), return_counts=True)
            total[pairs] += counts
        found = np.flatnonzero(total)
        yield _batch("pair long, held long", found, total[found])
    return run


def learn(chunks: DataFrame, vocabulary: int) -> tuple[Broadcast, dict[str, np.ndarray]]:
    """A model of the training texts in all chunks: what was counted, and the trained weights."""
    texts = chunks.select("chunk", "ids", "id_ends", "held_out")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        Encoder.of.cache_clear()  # all texts are encoded
        release_memory()
        return sum(np.bincount(training_texts(row)[0], minlength=vocabulary) for row in rows_of(iter([batch])))

    counts = tree_sum(texts, batch_sum(count), np.int64)
    counts = np.zeros(vocabulary, np.int64) if counts is None else counts
    # At most CLASSES ** 2 rows, whatever the corpus.
    pairs = (texts.mapInArrow(count_pairs(id_classes(counts)), "pair long, held long")
             .groupBy("pair").agg(F.sum("held").alias("held")).toArrow())
    follow = np.zeros(CLASSES ** 2, np.int64)
    follow[pairs.column("pair").to_numpy()] = pairs.column("held").to_numpy()
    model = Model.counted(counts, follow)
    # Sent once; later rounds and the scoring send new weights only.
    counted = chunks.sparkSession.sparkContext.broadcast((model.classes, model.share, model.follow))
    weights = model.weights

    for turn in range(ROUNDS):
        def train(batches: Batches) -> np.ndarray | None:
            model, memory, seen = Model(*counted.value, {n: w.copy() for n, w in weights.items()}), {}, 0
            for row in rows_of(batches):
                ids, ends = training_texts(row, ROUNDS, turn)
                if len(ids):
                    model.train(ids, ends, memory)
                    seen += len(ids)
            return np.append(to_vector(model.weights) * seen, seen) if seen else None

        total = tree_sum(texts, train, np.float64)
        if total is not None:
            weights = from_vector(total[:-1] / total[-1])
    return counted, weights


def apply(counted: Broadcast, weights: dict[str, np.ndarray]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        model = Model(*counted.value, weights)
        for row in rows_of(batches):
            ids, ends = stored_ids(row)
            found = model.log_probabilities(ids, ends)
            scores = np.add.reduceat(found, np.concatenate([[0], ends[:-1]])) / np.log(10)
            yield _batch("chunk long, scores array<double>", [row["chunk"].as_py()], [scores])
    return run


def finish(words: int, tokens: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for row in rows_of(batches):
            totals = np.concatenate([_numbers(t["totals"], np.int64) for t in row["answers"].values])
            counts, ends = totals[_numbers(row["words"])], _list(row["word_ends"])
            starts = np.concatenate([[0], ends[:-1]])
            base = np.log10((counts + 0.1) / (tokens + 0.1 * (words + 1)))
            yield _batch(SCORES, row["doc_id"].values, row["held_out"].values, ends - starts,
                         np.add.reduceat((counts > 0).astype(np.int64), starts), np.full(len(ends), tokens),
                         np.add.reduceat(base, starts), row["scores"].values)
    return run


def score(docs: DataFrame, held_out: Column, spec: str) -> DataFrame:
    """Log probability (base 10) of every whole text, learned from those where ``held_out`` is not true.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words between white space,
    A-Z lower-cased, and one end), ``n_known`` (tokens that training texts hold),
    ``train_tokens`` (of all training texts), ``base_score`` (by the tokens'
    smoothed shares) and ``score`` (by the attention model over the ids of the
    tokenizer file ``spec``).

    A null or empty text is its end alone. Repeated rows are texts each, and an
    empty table gives no rows. A text of any length is scored in one task, in
    windows. Other columns are not used.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "encoded-texts")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
     .mapInArrow(encode(spec), CHUNK).write.option("compression", "zstd").parquet(path))
    chunks = spark.read.parquet(path)
    asked = chunks.agg(F.sum(F.octet_length("keys"))).first()[0]
    if asked is None:
        return spark.createDataFrame([], SCORES)
    counted, weights = learn(chunks, Encoder.of(spec).tokenizer.get_vocab_size() + 1)

    path = fresh_dir(spark, "word-counts")
    (chunks.select("chunk", "keys", "counts")
     .mapInArrow(requests(1 + asked // 8 // BUCKET_WORDS), "bucket long, chunk long, keys binary, counts binary")
     .groupBy("bucket").applyInArrow(answers, "chunk long, bucket long, totals binary, words long, tokens long")
     .write.option("compression", "zstd").parquet(path))
    answered = spark.read.parquet(path)
    words, tokens = answered.agg(F.sum("words"), F.sum("tokens")).first()
    answered = answered.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("answers"))
    scores = chunks.select("chunk", "ids", "id_ends").mapInArrow(apply(counted, weights), "chunk long, scores array<double>")
    return (chunks.select("chunk", "doc_id", "held_out", "words", "word_ends").join(answered, "chunk").join(scores, "chunk")
            .mapInArrow(finish(words, tokens), SCORES))
