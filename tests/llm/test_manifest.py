"""Proofs of a dataset manifest against trees built plainly in Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from custodian.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, `row.path` string, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """The top of a tree and every leaf's siblings, left and right of it per level."""
    paths, level, width = [[] for _ in leaves], leaves, 1
    while len(level) > 1:
        for i, path in enumerate(paths):
            own = i // width
            run = range(own - own % 2, min(own - own % 2 + 2, len(level)))
            path.append(("".join(level[j] for j in run if j < own), "".join(level[j] for j in run if j > own)))
        level, width = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)], 2 * width
    return level[0], paths


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: climb([x[2] for x in sorted(trees[t])]) for t in langs}
    root, above = climb([built[t][0] for t in langs])
    return sorted((x[2], built[t][0], root, str(path + up)) for t, up in zip(langs, above)
                  for x, path in zip(sorted(trees[t]), built[t][1]))


def prove(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    docs = docs.withColumn("leaf", manifest.digest([F.col(c) for c in FIELDS]))
    return manifest.prove(docs, "leaf", "lang", "doc_id", ["row.path"])


def many(lang, n, start=0):
    return [(start + i, "s", lang, i, f"text {i}") for i in range(n)]


@pytest.mark.parametrize("rows", [
    [], many("en", 1), many("en", 257) + many(None, 2, 900) + many("", 3, 990) + many("é", 700, 2000) + many("z", 6, 5000),
    [(1, None, "en", None, None), (1, None, "en", None, None), (None, "", None, 3, ""), (None, "x", None, 3, "é" * 9),
     (2, "s", "en", 200_000, "long " * 40_000)]])
def test_proofs_equal_plain_trees(spark, rows):
    found = prove(spark, rows)
    got = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, str([tuple(s) for s in r.path])) for r in got) == (plain(rows) if rows else [])


def test_an_altered_leaf_does_not_fold_to_the_root(spark):
    found = prove(spark, many("en", 40)).withColumn("other", F.sha2(F.col("leaf"), 256))
    assert not found.filter(manifest.fold(F.col("other"), F.col("path")) == F.col("root")).count()
