"""Whitening of embeddings: directions of most variance, each scaled to variance one.

Entries become whole numbers, so that equal vectors are equal and sums are
exact. The covariance of the distinct vectors is summed by the tasks; only that
matrix, of the vectors' dimension squared, comes to the driver. There its
spectrum is sliced: how many eigenvalues lie above a value is the number of
positive entries of D in the LDL' form of the shifted covariance (Sylvester's
law of inertia). Such counts close in on each leading eigenvalue, Rayleigh
quotient iteration turns the interval into an eigenpair, and counts on both
sides of it certify its number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.llm.sums import Batches, batch_sum, tree_sum
from custodian.session import fresh_dir

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
LARGEST = 1 << 42
"""Entries are taken as no larger than this many steps, so that sums fit 64 bits."""
CUTS = 30
"""Shifts counted at once in every interval."""

WHITENED = ("id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whole_numbers(vector: Column) -> Column:
    """A vector's entries in steps; null if it is null or holds null or non-finite entries."""
    held = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * STEPS_PER_UNIT)))
    return F.when(held, F.transform(vector, lambda c: steps(c) + SHIFT))


# Spectrum slicing

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared subdiagonal of a tridiagonal matrix with the same inertia under any shift."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        v *= np.sqrt(2 / size)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= v * (v @ w) / 2
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues above every shift: positive pivots of the LDL' form of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    found = (pivot > 0).astype(np.int64)
    for entry, square in zip(diagonal[1:], squares):
        pivot = entry - shifts - square / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if scale == 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, squares = tridiagonal(matrix)
    number = np.arange(1, min(most, size) + 1)
    low, high = np.full(len(number), -scale), np.full(len(number), scale * 1.0001)
    while (high - low).max() > 1e-13 * scale:
        grid = low + (high - low) * np.linspace(0, 1, CUTS + 2)[:, None]
        inside = count_above(diagonal, squares, grid.ravel()).reshape(grid.shape) >= number
        inside[0], inside[-1] = True, False
        last = inside.sum(axis=0) - 1
        low, high = grid[last, number - 1], grid[last + 1, number - 1]

    values, vectors = np.zeros(0), np.zeros((size, 0))
    pick, eye, slack = np.random.default_rng(1), np.eye(size), 1e-12 * scale
    for k, shift in zip(number, (low + high) / 2):
        if shift < slack:  # no variance in what is left
            break
        vector = pick.standard_normal(size)
        value, fixed = shift, 2  # two steps at the shift bind the iteration to this eigenvalue
        for step in range(20):
            try:
                vector = np.linalg.solve(matrix - value * eye, vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * eye, vector)
            vector /= np.linalg.norm(vector)
            vector -= vectors @ (vectors.T @ vector)  # tells equal eigenvalues apart
            vector /= np.linalg.norm(vector)
            quotient = vector @ matrix @ vector
            if step >= fixed and np.linalg.norm(matrix @ vector - quotient * vector) < 1e-14 * scale:
                break
            value = quotient if step >= fixed - 1 else value
        above, below = count_above(diagonal, squares, np.array([quotient + slack, quotient - slack]))
        if not above < k <= below:
            raise ArithmeticError(f"eigenvalue {k} was not isolated")
        values, vectors = np.append(values, quotient), np.column_stack([vectors, vector])
    return values, vectors


# Sums over all rows

def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``part`` over all batches of vectors."""
    return tree_sum(rows, batch_sum(lambda batch: part(_matrix(batch.column(0), size)).ravel()), kind)


def whiten(rows: DataFrame, vector: str, key: str, components: int = 16) -> DataFrame:
    """Every vector's coordinates on the leading components, one row per vector and component.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (sum of squares of n times the vector less
    all vectors' sum, in steps; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest departure of the whitened vectors' covariance
    from the identity).

    Vectors that are null or hold null or non-finite entries are left out.
    Repeated vectors count once for the covariance and keep a result each.
    Vectors of another length than the most frequent one (the longest, if there
    are several) can't be compared and have no result. Components without
    variance are left out, so equal vectors alone, like an empty table, give no
    rows. Other columns are not used.
    """
    spark = rows.sparkSession
    steps = rows.select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("x")).filter("x is not null")
    path = fresh_dir(spark, "distinct-vectors")
    steps.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    common = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common["size"]:
        return spark.createDataFrame([], WHITENED).withColumnRenamed("id", key)
    size, n = common["size"], common["count"]
    fit = fit.filter(F.size("x") == size)

    sums = _total(fit, size, lambda x: x.sum(axis=0), np.int64)
    centre = sums // n
    rest = sums - n * centre

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - centre) - rest / n

    covariance = _total(fit, size, lambda x: (y := centred(x)).T @ y, np.float64).reshape(size, size) / n
    values, vectors = leading_pairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED).withColumnRenamed("id", key)
    scaled, found = vectors / np.sqrt(values), len(values)
    whitened = lambda x: centred(x) @ scaled
    middle = _total(fit, size, lambda x: whitened(x).sum(axis=0), np.float64) / n
    spread = _total(fit, size, lambda x: (y := whitened(x) - middle).T @ y, np.float64).reshape(found, found) / n
    error = float(np.abs(spread - np.eye(found)).max())
    explained = values / np.trace(covariance)

    def project(batches: Batches) -> Batches:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            off = n * (x - centre) - rest
            too_large = (off.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            repeat = lambda v: np.repeat(v, found)
            again = lambda v: np.tile(v, len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(repeat(np.arange(len(x))))),
                pa.array(again(np.arange(1, found + 1, dtype=np.int32))), pa.array(np.full(len(x) * found, n, np.int64)),
                pa.array(repeat((off ** 2).sum(axis=1)), mask=repeat(too_large)), pa.array(whitened(x).ravel()),
                pa.array(again(explained)), pa.array(np.full(len(x) * found, error))],
                names=[field.split()[0] for field in WHITENED.split(", ")])

    return steps.filter(F.size("x") == size).mapInArrow(project, WHITENED).withColumnRenamed("id", key)
