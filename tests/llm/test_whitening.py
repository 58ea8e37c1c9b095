"""Whitening against numpy's own eigenvectors and exact integer sums."""

import numpy as np
import pytest

from custodian.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def steps(vector):
    return np.floor(np.array(vector, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000


def held(vector):
    return vector is not None and all(c is not None and np.isfinite(c) for c in vector)


def check(found, rows, components):
    kept = {i: steps(v) for i, v in rows if held(v)}
    fit = np.unique(list(kept.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    scaled = vectors[:, order] / np.sqrt(values[order])
    assert len(found) == len(kept) * len(order)
    sign = {}
    for r in found:
        k = r.component - 1
        want = (kept[r.vec_id] - sums / n) @ scaled[:, k]
        sign.setdefault(k, np.sign(want * r.whitened)) if abs(want) > 1e-3 else None
        assert r.whitened * sign.get(k, 1) == pytest.approx(want, abs=1e-6)
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(kept[r.vec_id], sums))
        assert r.explained == pytest.approx(values[order[k]] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_equals_dense_eigenvectors(spark):
    pick = np.random.default_rng(3)
    mixed = (pick.standard_normal((300, 7)) @ pick.standard_normal((7, 7))).tolist()
    odd = [None, [1.0] * 6 + [None], [float("nan")] + [0.0] * 6, [float("inf")] + [0.0] * 6]
    rows = list(enumerate(mixed + odd + mixed[:40]))
    docs = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA).repartition(4)
    check(whitening.whiten(docs, "embedding", "vec_id", 5).collect(), rows, 5)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")]):
        found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id")
        assert found.columns[:2] == ["vec_id", "component"] and not found.count()


def test_vectors_on_a_line_have_one_component(spark):
    rows = [(i, [float(i), 2.0 * i, 0.0], "") for i in range(9)] + [(None, [4.0, 8.0, 0.0], ""), (99, [1.0], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id").collect()
    assert {r.component for r in found} == {1} and len(found) == 10
    assert {round(abs(r.whitened), 9) for r in found if r.vec_id in (4, None)} == {0.0}


@pytest.mark.parametrize("values", [[9, 9, 9, 1, 0.5], [5, 4.9999999, 3, 3, 0], [1e6, 1, 1e-3, 0, 0], [2, 2, 2, 2, 2]])
def test_slicing_finds_equal_and_tiny_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((5, 5)))
    matrix = q @ np.diag(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_pairs(matrix, 5)
    want = [v for v in values if v > 1e-11 * max(values)]
    assert len(found) == len(want)
    assert np.allclose(found, want, rtol=0, atol=1e-10 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
