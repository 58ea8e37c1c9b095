"""Sums of numpy arrays over all rows of a table, added up in a tree of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def batch_sum(part: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Batches], np.ndarray | None]:
    """A task's sum of ``part`` over its batches."""
    def run(batches: Batches) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(batch)
                total = new if total is None else total + new
        return total
    return run


def tree_sum(rows: DataFrame, part: Callable[[Batches], np.ndarray | None], kind: type) -> np.ndarray | None:
    """Sum of what ``part`` makes of each task's rows (None: nothing), arrays of one length; None if all are nothing."""
    def row(total: np.ndarray | None) -> Batches:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], names=["total"])

    def first(batches: Batches) -> Batches:
        yield from row(part(batches))

    def more(batches: Batches) -> Batches:
        yield from row(batch_sum(lambda b: sum(np.frombuffer(x.as_buffer(), kind) for x in b.column(0)))(batches))

    sums = rows.mapInArrow(first, "total binary")
    branches = isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    found = (sums.repartition(branches).mapInArrow(more, "total binary")
             .repartition(1).mapInArrow(more, "total binary").first())
    return None if found is None else np.frombuffer(found.total, kind)
