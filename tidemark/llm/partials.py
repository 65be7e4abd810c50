"""Sums over all tasks of an array of fixed size, such as column totals or a triangular factor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .stored import Scratch


def fold_tasks(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
               add: Callable[[np.ndarray, np.ndarray], np.ndarray], scratch: Scratch) -> np.ndarray | None:
    """Reduce ``rows`` to one array: ``part`` makes one of each task's batches, ``add`` joins two of them.

    All arrays have one shape and type. With many tasks their arrays are first
    joined in groups, about as many as each group has members, so neither a task
    nor the driver gets one from every task. None if no task gives an array.
    """
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = part(batches)
        if got is not None:
            yield _row(got)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _joined((_array(r) for batch in batches for r in batch.to_pylist()), add)
        if got is not None:
            yield _row(got)

    shape = "data binary, kind string, shape array<long>"
    parts = scratch.put(rows.mapInArrow(made, shape))
    groups = isqrt(parts.count())
    if groups > 8:
        parts = parts.repartition(groups).mapInArrow(joined, shape)
    return _joined((_array(r) for r in parts.toArrow().to_pylist()), add)


def _joined(arrays: Iterator[np.ndarray], add: Callable) -> np.ndarray | None:
    first = next(arrays, None)
    return None if first is None else reduce(add, arrays, first)


def _row(array: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"data": array.tobytes(), "kind": array.dtype.str, "shape": list(array.shape)}],
                                      pa.schema([("data", pa.binary()), ("kind", pa.string()), ("shape", pa.list_(pa.int64()))]))


def _array(row: dict) -> np.ndarray:
    return np.frombuffer(row["data"], row["kind"]).reshape(row["shape"])
