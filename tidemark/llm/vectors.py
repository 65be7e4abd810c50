"""Vector columns on an integer grid, so that sums and distances are exact in every task and order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import Scratch


def grid_rows(table: DataFrame, vector_col: str, steps: int, keep: tuple[str, ...], scratch: Scratch) -> tuple[DataFrame, int]:
    """Stored rows ``row`` (the columns of ``keep``) and ``x``, floor(steps * c) of every component; and their length.

    Left out are vectors that are null or empty or hold a null or non-finite
    component, and those of another length than most have (of equally frequent
    lengths the shorter counts).
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & (F.size(vector) > 0)
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = scratch.put(table.where(usable).select(F.struct(*keep).alias("row"), x.alias("x")))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("x") == (length[0] if length else 0)), length[0] if length else 0


def grids(batches: Iterator[pa.RecordBatch], length: int, column: str = "x", rows: int = 2000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of at most ``rows`` rows with their vectors as a matrix of 64-bit integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, piece.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)
