"""Helpers for operators that run Python over Arrow batches inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession


def per_worker(key: str, build: Callable[[], object]):
    """An object kept for the life of a Python worker process, so later tasks don't build it again.

    The functions of this library travel to the workers by value, which gives
    each task fresh module globals; this store sits outside them.
    """
    store = sys.modules.setdefault("_tidemark_worker", types.ModuleType("_tidemark_worker"))
    if not hasattr(store, key):
        setattr(store, key, build())
    return getattr(store, key)


def small_batches(spark: SparkSession) -> None:
    """Let this session hand Python at most 1,000 rows or 8 MB at a time, so executors and workers hold less text at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_rows: int = 1000,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column ``text`` of each piece stays near ``max_bytes``; one row is never cut."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = min(max_rows, batch.num_rows - start)
            while rows > 1 and _bytes(batch.column(text), start, rows) > max_bytes:
                rows //= 2
            yield batch.slice(start, rows)
            start += rows
    pa.default_memory_pool().release_unused()  # the worker may idle from here on, or run another kind of task


def _bytes(column: pa.Array, start: int, rows: int) -> int:
    import numpy as np

    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return int(at[column.offset + start + rows] - at[column.offset + start])
