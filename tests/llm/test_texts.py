"""Token codes, packing, fingerprints, languages, secrets and licences."""

import hashlib
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from brute import words
from custodian.llm import language, licenses, packing, secretscan, sketches, tokencodes
from custodian.llm.encoder import Encoder
from custodian.llm.text import buffers

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Made-up texts for these tests.
ODD = [None, "", " ", "a  b\n\nThe 'tis x's it's don't.\n next\r\n\tz", "é ́ x y　z", "<|endoftext|> A",
       "Straße ΣΑΣ İI , ,a,'s ''s", "日本語 テスト。 ok", "a\x1cb\x1f c", "long " * 9000, "same text", "same text"]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_whole_texts(tokenizer_spec, name, monkeypatch):
    pick = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(pick.choice("ab'sT. ,\n\t1é́ (-") for _ in range(pick.randint(0, 12)))
                                      for _ in range(3000)]
    texts += [f"{a}{chr(c)}b {chr(c)}" for c in range(0x20, 0x260) for a in ("", "x")] + ["long" * 100 + "er", "long" * 101]
    encoder = Encoder(tokenizer_spec(name))
    monkeypatch.setattr("custodian.llm.encoder.MOST_PIECES", 500)  # so that pieces are forgotten and met again
    for part in (texts[:2000], texts[1000:], texts[:1500]):
        ids, bounds = encoder.encode(*buffers(pa.array(part)))
        for i, text in enumerate(part):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def encoded(spec, texts):
    tokenizer = Encoder(spec).tokenizer
    return {d: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for d, t in texts.items()}


def test_token_codes_round_trip(spark, table, tokenizer_spec, scratch_dir):
    spec, texts = tokenizer_spec(FILES[0]), dict(enumerate(ODD))
    tokencodes.write_token_codes(table(ODD), f"{scratch_dir}/codes", spec, segment_tokens=20)
    found = {r.doc_id: r for r in tokencodes.read_token_codes(spark, f"{scratch_dir}/codes").collect()}
    at = 0
    for doc, ids in encoded(spec, texts).items():
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (at, len(ids), crc32(ids))
        at += len(ids)


def test_any_token_is_read_without_its_neighbours():
    ids = np.random.default_rng(3).choice([0, 7, 255, 256, 70_000, 20_000_000], 5000).astype(np.uint32)
    segment = tokencodes.Segment(tokencodes.pack_segment(np.array([5]), np.array([5000]), ids))
    assert [segment.token(i) for i in range(5000)] == ids.tolist() == segment.all_tokens().tolist()


def test_packing(table, small, tokenizer_spec):
    spec = tokenizer_spec(FILES[1])
    for docs, texts, size in ((table(ODD), dict(enumerate(ODD)), 256), (*small[::-1], 2048)):
        ids, at, ends, padding = encoded(spec, texts), dict.fromkeys(texts, 0), {}, 0
        rows = packing.pack(docs, spec, size).collect()
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            assert (r.start, r.doc_tokens) == (at[r.doc_id], len(ids[r.doc_id]))
            assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length])
            at[r.doc_id] += r.length
        assert at == {d: len(x) for d, x in ids.items()}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= size
        padding = sum(size - n for n in ends.values() if n & (n - 1))
        assert padding <= 0.01 * sum(ends.values())
    assert packing.pack(table([]), spec).count() == 0


def test_patterns_use_nearly_all_lengths():
    demand = np.bincount(np.random.default_rng(4).integers(1, 257, 50_000), minlength=257)
    used = packing.patterns(demand)
    taken = sum(p * n for p, n in used)
    assert (taken <= demand).all() and taken.sum() > 0.95 * demand.sum()
    assert all(p @ np.arange(257) == 256 for p, _ in used)


def test_patterns_come_from_a_solved_program(monkeypatch):
    calls, solve = [], packing.best_pattern
    monkeypatch.setattr(packing, "best_pattern", lambda *a: calls.append(a) or solve(*a))
    # Many short and full pieces, as in a corpus of long texts.
    demand = np.bincount((257 * np.random.default_rng(8).random(60_000) ** 2).astype(int), minlength=257)
    demand[0], demand[256] = 0, 30_000
    planned = sum(n for _, n in packing.patterns(demand))
    assert len(calls) < packing.ROUNDS
    assert planned >= 0.995 * (demand @ np.arange(257) // 256)


def test_edit_sensitivity(table, small):
    for docs, texts in ((table(ODD), dict(enumerate(ODD))), small[::-1]):
        found, ids = {r.doc_id: r for r in sketches.edit_sensitivity(docs, 4).collect()}, sorted(texts)
        for i, doc in enumerate(ids):
            text, after = texts[doc] or "", texts[ids[i - 1]] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            r = found[doc]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            sets = [{tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for w in map(words, (text, edited, after))]
            like = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1 for s in sets[1:]]
            assert abs(r.near_edited - like[0]) < 0.25 and abs(r.near_next - like[1]) < 0.25
            assert (r.fingerprint == found[ids[i - 1]].fingerprint) >= (text == after)
    assert sketches.edit_sensitivity(table([])).count() == 0
    assert sketches.edit_sensitivity(table([(None, "a b"), (None, "c d")])).count() == 2


def test_sketches_merge_and_estimate_containment():
    text = " ".join(f"w{i}" for i in range(40_000))
    part, whole, rest = sketches.sketches(*buffers(pa.array([text[:9000], text, "other words here"])))
    assert sketches.containment(part, whole) > 0.95 and sketches.likeness(part, whole) < 0.1
    assert (sketches.merge(part, whole) == whole).all()
    assert (sketches.from_text(sketches.to_text(rest)) == rest).all()


def test_sketches_keep_exactly_the_hashes_below_the_share(small, monkeypatch):
    texts = pa.array([t for t in small[0].values() if len(words(t)) > 60])
    kept = sketches.sketches(*buffers(texts))
    monkeypatch.setattr(sketches, "SCALE", 1)
    every = sketches.sketches(*buffers(texts))
    limit = (1 << 32) // 2
    assert all((k == e[e < limit]).all() and len(k) == (e < limit).sum() for k, e in zip(kept, every))
    assert [len(e) for e in every[:20]] == [len({tuple(w[j:j + 5]) for j in range(len(w) - 4)})
                                            for w in map(words, texts[:20].to_pylist())]


def test_languages(spark, small, table):
    texts, docs = small
    labels = {r.doc_id: r.lang for r in docs.collect()}
    model = language.learn(docs.filter("doc_id % 4 != 0"))
    found = {r.doc_id: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    held = [d for d in texts if d % 4 == 0]
    assert sum(found[d].lang_pred == labels[d] for d in held) > 0.95 * len(held)
    one, two = (next(t for d, t in texts.items() if labels[d] == k and 600 < len(t) < 6000)[:600] for k in ("de", "es"))
    odd = {r.doc_id: r for r in language.identify(table([None, "", "12 !?", "…", one + " " + two]), model, ["doc_id"]).collect()}
    assert [(odd[i].lang_pred, odd[i].score) for i in range(4)] == [("und", 0.0)] * 4
    assert [s.lang for s in odd[4].spans] == ["de", "es"]
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(table(["a b"]), nothing, ["doc_id"]).collect()} == {"und"}
    assert language.keep_identified(docs, model, 0.5).columns == docs.columns


def test_scripts_of_no_learned_language(small, table):
    texts, docs = small
    model = language.learn(docs)
    latin = next(t for t in texts.values() if len(t or "") > 600)[:300]
    russian, chinese = "«Это простой текст» на другом языке. " * 9, "「这是一个简单的句子」，没有空格。" * 18
    rows = table([russian, chinese, latin + " " + russian[:300], latin + " " + russian * 3, "“" + latin + "” 😀 — ₂"])
    found = {r.doc_id: r for r in language.identify(rows, model, ["doc_id"]).collect()}
    assert all(found[i].lang_pred in model.languages and found[i].score == 0 for i in (0, 1))
    assert 0.4 < found[2].score < 0.6 and found[2].spans[-1].lang == "und" and found[4].score > 0.9
    assert {r.doc_id for r in language.keep_identified(rows, model, 0.3).collect()} == {2, 4}


def test_more_languages_than_a_byte_can_number(spark):
    # Made-up languages, each with letter pairs of its own.
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    word = lambda i: alphabet[i % 26] + alphabet[i // 26] + alphabet[(i * 7) % 26]
    rows = [(i, " ".join([word(i) * 2] * 20), f"lang{i:03d}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.learn(docs), ["doc_id"]).collect()
    assert all(r.lang_pred == f"lang{r.doc_id:03d}" for r in found)


def test_the_best_course_of_languages():
    draw = np.random.default_rng(5)
    scores, bounds = draw.normal(0, 4, (12, 3)).astype(np.float32), np.array([0, 5, 5, 12])
    found = language.courses(scores, bounds, 3.0)
    for a, b in zip(bounds, bounds[1:]):
        value = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 3 * sum(x != y for x, y in zip(p, p[1:]))
        best = max((value(p) for p in np.ndindex(*[3] * (b - a))), default=0)
        assert value(tuple(found[a:b])) == pytest.approx(best, abs=1e-4)


def test_secrets_equal_separate_searches(table):
    # Made-up credentials, put together at random.
    parts = ["token", "TOKEN", "api_key", "apikey", "passwd", "=", ":", " ", "'", '"', "abc123", "AKIA", "ABCDEFGH12345678", "é",
             "0123456789abcdef", "deadbeefdeadbeefdeadbeef", "x", "\n", "secret", "ghp_" + "a1" * 20, "."]
    pick = random.Random(6)
    texts = [None, ""] + ["".join(pick.choice(parts) for _ in range(pick.randint(1, 14))) for _ in range(1500)]
    rules = [(r.kind, re.compile(r.pattern.replace("{8,}", "+"), re.I | re.A if r.any_case else re.A), r) for r in secretscan.BASE_RULES]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secretscan.find_secrets(table(texts)).collect()}
    for doc, text in enumerate(texts):
        want = sorted((m.start(), i, m.end()) for i, (kind, pattern, rule) in enumerate(rules)
                      for m in pattern.finditer(text or "") if len(m[2] if kind == "assign" else m[0]) >= rule.least)
        base = [s for s in found[doc] if s[0] in ("assign", "access", "hex")]
        assert base == [(rules[i][0], a, b) for a, i, b in want], repr(text)
    assert any(s[0] == "github" for spans in found.values() for s in spans)


def test_licenses(table):
    notice = licenses.MORE[-4].text
    texts = [None, "", "MIT License", "the mit license and the Apache-License; GNU General Public License mit license",
             "general public", notice, notice.replace("free of charge", "wholly free of charge"), "mit " * 5000]
    found = {r.doc_id: r for r in licenses.find_licenses(table(texts)).collect()}
    spans = lambda d: [(s.first_word, s.n_words, s.label) for s in found[d].spans]
    assert [found[d].n_words for d in range(5)] == [len(words(t)) for t in texts[:5]]
    assert spans(3) == [(1, 2, "mit"), (5, 2, "apache"), (8, 3, "gpl"), (11, 2, "mit")]
    assert [spans(d) for d in (0, 1, 4, 7)] == [[]] * 4 and spans(2) == [(0, 2, "mit")]
    assert [s[2] for s in spans(5)] == [s[2] for s in spans(6)] == ["mit"] and found[5].score == 1.0
    assert licenses.find_licenses(table([])).count() == 0
