"""Repeated passages, near duplicates, repeated lines and benchmark matches against brute force."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brute import lower, words
from custodian.llm import leaks, lines, repeats, simhash

# Made-up texts for these tests.
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u", "ané")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def odd_texts():
    passage = prose(1, 60)
    return [None, "", "  ", "one", prose(2, 80), prose(3, 40) + " " + passage, passage + "\n" + prose(4, 30),
            prose(2, 80), "ba be " * 400, prose(5, 3000) + " " + passage, prose(6, 49), prose(6, 49), (99, None)]


def covered(spans):
    return {(d, i) for d, start, n in spans for i in range(start, start + n)}


def check_repeats(docs, texts):
    places = {}
    for doc in sorted(texts):
        w = words(texts[doc])
        for i in range(len(w) - 49):
            places.setdefault(tuple(w[i:i + 50]), []).append((doc, i, 50))
    found = repeats.repeated_passages(docs).collect()
    every = covered(p for v in places.values() if len(v) > 1 for p in v)
    later = covered(p for v in places.values() for p in v[1:])
    assert covered((r.doc_id, r.start_word, r.n_words) for r in found) == every
    assert covered((r.doc_id, r.start_word, r.n_words) for r in found if not r.is_first) == later
    for r in found:
        first = words(texts[r.first_doc_id])[r.first_start_word:][:r.n_words]
        assert words(texts[r.doc_id])[r.start_word:][:r.n_words] == first


def as_dict(rows):
    return {r[0]: r[1] for r in ((r if isinstance(r, tuple) else (i, r)) for i, r in enumerate(rows))}


def test_repeated_passages(table, small):
    check_repeats(table(odd_texts()), as_dict(odd_texts()))
    check_repeats(small[1], small[0])
    assert repeats.repeated_passages(table([])).count() == 0
    assert repeats.repeated_passages(table([(None, prose(1, 60)), (1, prose(1, 60))])).count() == 0


def fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sorted(prints):
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in prints}


def test_near_duplicates(table, small):
    base = prose(7, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 10)]
    for docs, texts in ((table(odd_texts() + near), as_dict(odd_texts() + near)), small[::-1]):
        prints = {d: fingerprint(t) for d, t in texts.items()}
        found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
        assert {d: r.print % (1 << 64) for d, r in found.items()} == prints
        assert {d: r.component_id for d, r in found.items()} == components(prints)
    assert simhash.near_duplicates(table([])).count() == 0


def test_fingerprints_are_not_gathered_for_joins(spark, table):
    found = simhash.near_duplicates(table(odd_texts()))
    links = simhash.close_links(found.select("print").distinct(), 4)
    for result in (found, links):
        result.count()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_links_of_a_large_group_connect_it_without_all_pairs():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 10, 600).astype(np.uint64))
    links = [(int(a), int(b)) for u, v in simhash._forest(values, 2) for a, b in zip(u, v)]
    assert len(links) < len(values) and all((a ^ b).bit_count() <= 2 for a, b in links)
    reached = {int(values[0])}
    for a, b in links:
        assert a in reached
        reached.add(b)
    assert reached == set(values.tolist())


def test_large_keys_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    prints = {i: v for i, v in enumerate(np.random.default_rng(2).integers(0, 1 << 9, 90).tolist())}
    distinct = spark.createDataFrame([(v,) for v in set(prints.values())], "print long")
    edges = simhash.close_links(distinct, 2).collect()
    joined = {v: v for v in prints.values()}
    for _ in joined:
        for e in edges:
            joined[e.u] = joined[e.v] = min(joined[e.u], joined[e.v])
    close = [(a, b) for a in joined for b in joined if (a ^ b).bit_count() <= 2]
    assert all(joined[a] == joined[b] for a, b in close)


def expected_lines(texts):
    seen, out = set(), {}
    documents = Counter(x for t in texts.values() for x in set((t or "").split("\n")) if any(map(str.isalpha, x)))
    for doc in sorted(texts):
        if not texts[doc]:
            out[doc] = texts[doc]
            continue
        held, gone = texts[doc].split("\n"), set()
        for i in range(len(held)):
            for n in (1, 2):
                if i + n <= len(held) and (n == 2 or len(held[i]) >= 40 or documents[held[i]] >= 50):
                    run = tuple(held[i:i + n])
                    gone |= set(range(i, i + n)) if run in seen else set()
                    seen.add(run)
        out[doc] = "\n".join(x for i, x in enumerate(held) if i not in gone)
    return out


def test_repeated_lines(table, small):
    long = "a line that is long enough to be deleted alone"
    rows = [None, "", "a\nb\nc", "x\na\nb\ny", f"{long}\nq", f"r\n{long}\n", "a\nq\nb", "a\nb\nc", "a\na\na\na", "\n\n\n",
            "k\n" * 3000]
    for docs, texts in ((table(rows), as_dict(rows)), small[::-1]):
        found = lines.drop_repeated_lines(docs).collect()
        assert {r.doc_id: r.text for r in found} == expected_lines(texts)
    twice = table([(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (None, "a\nb")])
    assert [r.text for r in lines.drop_repeated_lines(twice).collect()] == ["a\nb"] * 4
    assert lines.drop_repeated_lines(table([])).count() == 0
    assert "Python" not in lines.drop_repeated_lines(table(rows))._jdf.queryExecution().toString().partition("Physical")[2].replace("Scan ExistingRDD", "")


def test_repeated_runs_come_from_selected_lines(table, monkeypatch):
    pick = random.Random(9)
    run = [f"r{i}" for i in range(12)]
    rows = ["\n".join([f"{d}-{i}" for i in range(pick.randint(0, 9))] + run[pick.randint(0, 4):pick.randint(7, 12)] + [str(d)])
            for d in range(30)]
    for window in (2, 3, 5):
        seen, want = set(), {}
        for doc, held in enumerate(x.split("\n") for x in rows):
            gone = set()
            for i in range(len(held) - window + 1):
                if tuple(held[i:i + window]) in seen:
                    gone |= set(range(i, i + window))
                seen.add(tuple(held[i:i + window]))
            want[doc] = "\n".join(x for i, x in enumerate(held) if i not in gone)
        for block in (3, 1000):
            monkeypatch.setattr(lines, "BLOCK", block)
            assert {r.doc_id: r.text for r in lines.drop_repeated_lines(table(rows), window).collect()} == want
    monkeypatch.setattr(lines, "selected", lambda hashes, window: F.array().cast("array<int>"))
    assert [r.text for r in lines.drop_repeated_lines(table(rows)).orderBy("doc_id").collect()] == rows


def test_short_lines_need_a_share_of_all_documents(table):
    rows = [f"start {i}\nelse:\nend {i}" for i in range(60)] + [f"other {i}" for i in range(60)]
    gone = lambda share: sum(r.gone for r in lines.drop_repeated_lines(table(rows), count="gone", share=share).collect())
    assert (gone(0.5), gone(0.6)) == (59, 0)


def test_short_lines_of_many_documents(table):
    rows = [f"start {i}\nOur header\nmiddle {i}\n\nlater {i}\n}}\nend {i}" + "\nBy chance" * (i > 0) for i in range(50)]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(table(rows), count="gone").collect()}
    assert {d: r.text for d, r in found.items()} == expected_lines(as_dict(rows))
    assert found[0].text == rows[0] and found[7].text == "start 7\nmiddle 7\n\nlater 7\n}\nend 7\nBy chance"
    assert [found[i].gone for i in (0, 1, 49)] == [0, 1, 1]
    # The same row again is not a further document.
    twice = table([(i, rows[i]) for i in range(49)] * 2)
    assert {r.text for r in lines.drop_repeated_lines(twice).collect()} == set(rows[:49])


def test_benchmark_matches(spark, table, small, data_root):
    items = [("1", prose(20, 30)), ("2", prose(21, 4)), ("3", None), ("4", ""), ("10", prose(20, 30)), (None, prose(23, 12))]
    rows = [None, "", prose(20, 30)[20:], "x " + prose(21, 4) + " y " + prose(21, 4), prose(22, 2000) + " " + prose(20, 12),
            prose(20, 30).upper(), prose(23, 12), prose(21, 3)]
    made = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, min(1, len(w)))):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = {}
    for doc, text in as_dict(rows).items():
        w, hit, named = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= owners - {None}
        want[doc] = (len(w), len(hit), sorted(named))
    for block in (2_000_000, 40):
        found = leaks.leak_summary(leaks.find_leaks(table(rows), made, block_words=block)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found} == want
    assert leaks.find_leaks(table([]), made).count() == 0
    assert {r.n_hit for r in leaks.leak_summary(leaks.find_leaks(table(rows), made.limit(0))).collect()} == {0}


def test_benchmark_blocks_keep_every_row(spark, table):
    items = spark.createDataFrame([(str(i), prose(30 + i, 12)) for i in range(4)], "item_id string, text string")
    both = prose(33, 12) + " x " + prose(30, 12)
    docs = table([(1, both), (1, both), (1, prose(31, 12)), (None, prose(32, 12)), (None, "none"), (None, None)])
    whole, parts = (sorted(map(repr, leaks.find_leaks(docs, items, block_words=n).collect())) for n in (2_000_000, 20))
    assert len(parts) == 6 and parts == whole


def test_repeated_rows_are_one_place(spark, table):
    text = prose(41, 60)
    twice = table([(1, text), (1, text), (2, prose(42, 60))])
    assert not repeats.repeated_passages(twice).count()
    found = repeats.repeated_passages(twice.union(table([(3, text)]))).collect()
    assert sorted((r.doc_id, r.n_words, r.is_first) for r in found) == [(1, 60, True), (3, 60, False)]
