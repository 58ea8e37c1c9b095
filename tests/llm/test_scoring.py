"""Scores of texts: the word model against plain counts, the attention model by its own laws and held-out texts."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import lower
from custodian.llm import attention, scoring

FILE = "word_bpe_49k.json"


def prose(seed, n):
    """Made-up text in which every word calls for the next one."""
    pick, word, out = random.Random(seed), 0, []
    for _ in range(n):
        word = (word * 3 + pick.randint(1, 2)) % 50
        out.append(f"{'bdfgklmnpr'[word % 10]}{'aeiou'[word // 10]}tion")
    return " ".join(out)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [" "]


def check_words(found, texts, held):
    words = Counter(w for i, t in enumerate(texts) if not held(i) for w in tokens(t))
    total = sum(words.values())
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(own), total)
        assert r.n_known == sum(words[w] > 0 for w in own)
        want = sum(log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in own)
        assert r.base_score == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_words_equal_plain_counts(spark, table, tokenizer_spec, monkeypatch):
    texts = [None, "", " \n\t", "One one ONE É é two", "two", "a" * 5000, "new words here", "new words here",
             "be ba " * 5000] + [prose(i, 40) for i in range(30)]
    monkeypatch.setattr(scoring, "BUCKET_WORDS", 50)
    found = scoring.score(table(texts), F.col("doc_id") % 3 == 0, tokenizer_spec(FILE)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    check_words(found, texts, lambda i: i % 3 == 0)
    assert all(r.score < 0 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[0] == scores[1] == scores[2] and scores[6] == pytest.approx(scores[7])


def test_no_texts_and_nothing_to_learn_from(spark, table, tokenizer_spec):
    assert not scoring.score(table([]), F.lit(False), tokenizer_spec(FILE)).count()
    row, = scoring.score(table([(None, "some words")]), F.lit(True), tokenizer_spec(FILE)).collect()
    assert (row.doc_id, row.n_known, row.train_tokens, row.base_score) == (None, 0, 0, 0.0) and row.score < 0


def test_held_out_texts_are_predicted_better_than_by_words_alone(spark, table, tokenizer_spec):
    found = scoring.score(table([prose(i, 200) for i in range(300)]), F.col("doc_id") % 10 == 0, tokenizer_spec(FILE))
    held = found.filter("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert held.score > 0.8 * held.base


@pytest.mark.parametrize("place", [0, 3, 10, 39])
def test_the_model_trains_on_every_training_text(spark, tokenizer_spec, place):
    """One text of forty is there to learn from, wherever it stands."""
    rows = [(i, prose(i, 40), i != place) for i in range(40)]
    spec = tokenizer_spec(FILE)
    chunks = (spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
              .mapInArrow(scoring.encode(spec), scoring.CHUNK))
    counted, weights = scoring.learn(chunks, scoring.Encoder.of(spec).tokenizer.get_vocab_size() + 1)
    untrained = attention.Model.counted(np.ones(10), np.zeros(attention.CLASSES ** 2)).weights
    assert not np.array_equal(weights["gate"], untrained["gate"])


def small_model():
    pick = np.random.default_rng(2)
    ids = pick.integers(0, 30, 400)
    ends = np.array([1, 7, 60, 61, 200, 400])
    ids[ends - 1] = 30
    classes = attention.id_classes(np.bincount(ids, minlength=31))
    pairs = np.bincount(attention.class_pairs(classes[ids]), minlength=attention.CLASSES ** 2)
    model = attention.Model.counted(np.bincount(ids, minlength=31), pairs)
    model.train(ids, ends, {})
    return model, ids, ends


def test_chances_of_all_next_ids_add_up_to_one():
    model, ids, _ = small_model()
    for begin in (0, 5, 23):
        chances = [model.log_probabilities(np.append(ids[7:7 + begin], [i, 30]), np.array([begin + 2]))[-2] for i in range(31)]
        assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_every_id_depends_on_earlier_ones_of_its_text_only():
    model, ids, ends = small_model()
    whole = model.log_probabilities(ids, ends)
    for begin, end in zip([0, *ends], ends):
        assert model.log_probabilities(ids[begin:end], np.array([end - begin])) == pytest.approx(whole[begin:end], abs=1e-5)
    later = ids.copy()
    later[300:399] = 3
    assert model.log_probabilities(later, ends)[:300] == pytest.approx(whole[:300], abs=1e-5)


def test_slopes_equal_differences_of_the_loss():
    model, ids, ends = small_model()
    _, held, *batch = next(model.windows(ids, ends))
    slopes = model.slopes(held, *batch)

    def loss():
        *_, gate, chance = model.predict(*batch, model.topics())
        return -(np.log((gate.astype(float) * chance).sum(axis=1)) * held.ravel()).sum() / held.sum()

    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, found = model.weights[name][at], []
        for step in (0.01, -0.01):
            model.weights[name][at] = middle + step
            found.append(loss())
        model.weights[name][at] = middle
        assert (found[0] - found[1]) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=1e-6)
