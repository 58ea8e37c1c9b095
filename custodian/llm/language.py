"""Languages of whole texts, also where a text changes its language.

Every word is scored for each learned language by its letter sequences. The
script of its first letter narrows the candidates: a language that is not
written in that script is out, and a word in a script of no learned language has
no language. The Viterbi algorithm then finds the most likely
course of languages through the words, where each change costs
``SWITCH_PENALTY``, so single borrowed words do not count as changes. The spans
it finds label the text: its language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.llm.text import BYTE_BASE, Words, distinct, find_words, mix, quoted, ragged, slices

ROWS_PER_LANGUAGE = 5_000
"""About how many labelled texts of each language the scores are learned from."""

SWITCH_PENALTY = 12.0
LEAST_SCORE = -6.0
"""No word speaks more strongly against a language than this (natural logarithm)."""

NO_LANGUAGE = "und"
BUCKETS = 1 << 16
GROUP_WORDS = 400_000
"""Words whose courses are found together; bounds a task's memory."""

# First code points of runs of scripts; each run ends where the next one begins.
SCRIPTS = {
    "Latin": 0x0041, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590,
    "Arabic": 0x0600, "Syriac": 0x0700, "Indic": 0x0900, "Thai": 0x0E00, "Lao": 0x0E80, "Tibetan": 0x0F00,
    "Myanmar": 0x1000, "Georgian": 0x10A0, "Jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780,
    "Latin extended": 0x1E00, "Greek extended": 0x1F00, "Symbols": 0x2000, "Kana": 0x3040, "Han": 0x3400,
    "Hangul": 0xAC00, "Compatibility": 0xF900,
}
FIRST_OF_SCRIPT = np.array(list(SCRIPTS.values()))
NUMBER = {name: i for i, name in enumerate(SCRIPTS, 1)}
NO_SCRIPT = [0, NUMBER["Symbols"], NUMBER["Compatibility"]]
"""Runs of signs that any language may use."""
EXTENDS = {"Latin extended": "Latin", "Greek extended": "Greek", "Jamo": "Hangul"}

_B = np.arange(256)
IN_WORD = ((_B >= 0x61) & (_B <= 0x7A)) | (_B >= 0x80)
FEATURES = 2 * BUCKETS + len(SCRIPTS) + 1


def scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script number of the character at each start; 0 for what lies before the first run."""
    ahead = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    one, two, three, four = (ahead[starts + i] for i in range(4))
    point = np.select(
        [one < 0x80, one < 0xE0, one < 0xF0],
        [one, (one & 0x1F) << 6 | two & 0x3F, (one & 0x0F) << 12 | (two & 0x3F) << 6 | three & 0x3F],
        (one & 7) << 18 | (two & 0x3F) << 12 | (three & 0x3F) << 6 | four & 0x3F)
    return np.searchsorted(FIRST_OF_SCRIPT, point, side="right")


def letter_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Script number of each word's first letter, after any quotation marks or other signs."""
    found = scripts(data, starts)
    signs = np.flatnonzero(np.isin(found, NO_SCRIPT) | (data[starts] == 0xC2))
    size = ends[signs] - starts[signs]
    at, word = ragged(starts[signs], size), np.repeat(signs, size)
    # Bytes from 0x80 to 0xBF go on with a character; 0xC2 begins the signs from U+0080 to U+00BF.
    begins = ((data[at] & 0xC0) != 0x80) & (data[at] != 0xC2)
    at, word = at[begins], word[begins]
    script = scripts(data, at)
    letter = ~np.isin(script, NO_SCRIPT)
    first, place = np.unique(word[letter], return_index=True)
    found[signs] = 0
    found[first] = script[letter][place]
    return found


def letter_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bucket of all three- and four-byte sequences, with a blank at each end of a word."""
    size = ends - starts
    padded = np.full(int((size + 2).sum()) + 4, 0x20, np.uint64)
    begins = np.cumsum(size + 2) - (size + 2)
    padded[ragged(begins + 1, size)] = data[ragged(starts, size)]
    words, buckets = [], []
    for part, (length, places) in enumerate(((3, size), (4, size - 1))):
        at = ragged(begins, places)
        packed = sum(padded[at + i] << np.uint64(8 * i) for i in range(length))
        words.append(np.repeat(np.arange(len(size)), places))
        buckets.append((mix(packed * np.uint64(BYTE_BASE)) >> np.uint64(48)).astype(np.int64) + part * BUCKETS)
    return np.concatenate(words), np.concatenate(buckets)


def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(lowered(batches)):
        words = find_words(data, offsets, IN_WORD)
        names, code = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object), return_inverse=True)
        lang = np.repeat(code, words.counts)
        codes, first = distinct(words.hashes + lang.astype(np.uint64) * np.uint64(BYTE_BASE))
        times, lang, starts = np.bincount(codes), lang[first], words.starts[first]
        word, bucket = letter_features(data, starts, words.ends[first])
        script = scripts(data, starts) + 2 * BUCKETS
        counts = np.bincount(np.concatenate([lang[word] * FEATURES + bucket, lang * FEATURES + script]),
                             np.concatenate([times[word], times]), minlength=1).astype(np.int64)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(names[some // FEATURES].astype(str)), pa.array(some % FEATURES),
                                          pa.array(counts[some])], names=["lang", "feature", "n"])


@dataclass
class Model:
    """Learned languages, scores of letter sequences, the languages written in each script, and scripts of none."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray
    foreign: np.ndarray

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word for each language, 0 for its best one, and whether its script is foreign to all."""
        codes, first = distinct(words.hashes)
        starts, ends = words.starts[first], words.ends[first]
        word, bucket = letter_features(words.data, starts, ends)
        score = np.stack([np.bincount(word, row[bucket], len(first)) for row in self.scores], axis=1)
        candidate = self.written[scripts(words.data, starts)]
        score = np.where(candidate, score, -np.inf)
        score = np.maximum(score - score.max(axis=1, keepdims=True), LEAST_SCORE)
        foreign = self.foreign[letter_scripts(words.data, starts, ends)]
        score = np.where(foreign[:, None], 0, np.where(candidate, score, 2 * LEAST_SCORE))
        return score.astype(np.float32)[codes], foreign[codes]


def learn(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang`` of about ``rows_per_language`` texts of each language.

    Rows without either are left out. The model's size depends on the number of
    languages only.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, FEATURES)), np.zeros((len(SCRIPTS) + 1, 0), bool),
                     np.zeros(len(SCRIPTS) + 1, bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (sample.mapInArrow(_count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), FEATURES))
    table[np.searchsorted(languages, counts["lang"]), counts["feature"]] = counts["n"]
    scores = [np.log((part + 0.5) / (part + 0.5).sum(axis=1, keepdims=True))
              for part in (table[:, :BUCKETS], table[:, BUCKETS:2 * BUCKETS])]
    of_script = table[:, 2 * BUCKETS:].T
    written = of_script > 0.001 * of_script.sum(axis=0)
    foreign = ~written.any(axis=1)
    written[foreign] = True
    foreign[NO_SCRIPT] = False
    for more, base in EXTENDS.items():
        foreign[NUMBER[more]] &= foreign[NUMBER[base]]
    return Model(languages, np.concatenate(scores, axis=1), written, foreign)


def courses(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word, for all texts in step (longest first)."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = bounds[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    origin = np.zeros(len(scores), np.int32)
    for t, k in enumerate(active.tolist()):
        at = starts[:k] + t
        now = total[:k]
        if t:
            best = now.argmax(axis=1)
            jump = now[np.arange(k), best][:, None] - penalty
            stays[at], origin[at] = now >= jump, best
            np.maximum(now, jump, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int32)
    state = total.argmax(axis=1).astype(np.int32)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at, now = starts[:k] + t, state[:k]
        label[at] = now
        state[:k] = np.where(stays[at, now], now, origin[at])
    return label


PREDICTED = "lang_pred string, score double, spans array<struct<lang:string,first_word:long,n_words:long>>"
SPAN_TYPE = [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]


def predict(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    width = max(1, len(model.languages))

    def finish(group: list[tuple[pa.Array | np.ndarray, ...]]) -> pa.RecordBatch:
        ids = pa.concat_arrays([g[0] for g in group])
        counts, letters, sizes, scores, foreign = (np.concatenate([g[i] for g in group]) for i in range(1, 6))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        text, n = np.repeat(np.arange(len(counts)), counts), len(model.languages)
        label = np.where(foreign, n, courses(scores, bounds))
        every = np.bincount(text, sizes, len(counts))
        held = np.bincount((text * width + label)[~foreign], sizes[~foreign], len(counts) * width).reshape(-1, width)
        names = np.array([*model.languages, NO_LANGUAGE], dtype=object)
        language = names[np.where(letters, held.argmax(axis=1) if n else n, n)]
        score = np.where(letters, held.max(axis=1) / np.maximum(every, 1), 0.0)
        first = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (text[1:] != text[:-1])])[:len(label)])
        spans = pa.StructArray.from_arrays(
            [pa.array(names[label[first]], pa.string()), pa.array(first - bounds[text[first]], pa.int64()),
             pa.array(np.diff(np.append(first, len(label))), pa.int64())], fields=[pa.field(*f) for f in SPAN_TYPE])
        places = np.searchsorted(text[first], np.arange(len(counts) + 1))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(language, pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(places, pa.int32()), spans)],
            names=["key", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = [], 0
        for rows, data, offsets in slices(lowered(batches)):
            words = find_words(data, offsets, IN_WORD if model.languages else np.zeros(256, bool))
            plain = np.concatenate([[0], np.cumsum((data >= 0x61) & (data <= 0x7A))])[offsets]
            letters = np.diff(plain) > 0
            for i in np.flatnonzero(~letters & (words.counts > 0)):
                letters[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode()))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            group.append((rows.column("key"), words.counts, letters, characters[words.ends] - characters[words.starts],
                          *(model.word_scores(words) if len(words.hashes)
                            else (np.zeros((0, width), np.float32), np.zeros(0, bool)))))
            held += len(words.hashes)
            if held >= GROUP_WORDS:
                yield finish(group)
                group, held = [], 0
        if group:
            yield finish(group)
    return run


def identify(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Language of every whole text, beside the columns in ``keep``.

    ``lang_pred`` is the language with the most letters, ``score`` its share of
    them (0 to 1), ``spans`` the stretches of words of one language. Words in a
    script that no learned language uses are ``und`` in ``spans``, and their
    letters count against the score; a text with no other letters has score 0. A
    text that is null or has no letters is ``und`` with score 0, and so is every
    text if nothing was learned. Texts of any length are labelled as a whole.
    Repeated rows give repeated results.
    """
    return _predicted(docs, model, keep).select("key.*", "lang_pred", "score", "spans")


def _predicted(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in keep]).alias("key"), "text")
    kind = T.StructType([rows.schema["key"], *T.StructType.fromDDL(PREDICTED)])
    return rows.mapInArrow(predict(model), kind)


def keep_identified(docs: DataFrame, model: Model, least_share: float) -> DataFrame:
    """Rows of ``docs`` whose text has a language with at least ``least_share`` of its letters."""
    found = _predicted(docs, model, docs.columns)
    return found.filter((F.col("lang_pred") != NO_LANGUAGE) & (F.col("score") >= least_share)).select("key.*")
