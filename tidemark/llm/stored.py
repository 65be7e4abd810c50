"""Intermediate tables in the shared folder of the cluster, where they outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from ..session import run_folder
from .arrow import small_batches

#: A table of a few numbers per row is sent to every task only up to this many rows.
BROADCAST_ROWS = 500_000
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small; otherwise as it is, to be shuffled."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


class Scratch:
    """A new folder for one run; ``put`` writes a table there and returns a frame that reads it.

    The shuffle files behind a written table are removed at once, so the disk
    holds those of one step only.
    """

    def __init__(self, spark, name: str):
        small_batches(spark)
        self._spark, self._folder, self._count = spark, run_folder(spark, name), 0

    def put(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{self._count}"
        self._count += 1
        before = self._spark.conf.get(_CLEANUP)
        self._spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_CLEANUP, before)
        return self._spark.read.schema(df.schema).parquet(path)
