"""Tables with one row per key, kept in hash buckets of which a batch rewrites only those it touches.

Layout under ``root``: ``data/<batch>-<id>/bucket=<n>/`` holds the rows of the
buckets that a batch changed, and ``maps/batch=<n>`` says for every bucket which
folder is its newest. A map is written last, in one small file, so readers see a
batch whole or not at all, and nothing that is being read is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

class KeyedTable:
    """A table of ``schema`` (names and types as text) with the columns of ``key`` as its key, fed by one numbered series of batches.

    ``buckets`` counts when the table is created; an existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: str, buckets: int = 64):
        self.spark, self.root, self.key, self.schema, self._buckets = spark, root.rstrip("/"), list(key), T.StructType.fromDDL(schema), buckets
        self._made: set[str] = set()
        self._stale: dict[int, str | None] = {}
        self._maps: list[int] = []

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, dict[int, str | None]]:
        """Number of the last batch (-1 for a new table) and the folder of every bucket, None if it is empty."""
        if not self._files().exists(self._path("maps")):
            return -1, dict.fromkeys(range(self._buckets))
        batches = [int(s.getPath().getName().partition("=")[2]) for s in self._files().listStatus(self._path("maps"))
                   if s.getPath().getName().startswith("batch=")]
        for batch in sorted(batches, reverse=True):  # a map without rows was never finished
            rows = self.spark.read.schema("bucket int, folder string").parquet(f"{self.root}/maps/batch={batch}").collect()
            if rows:
                return batch, {r.bucket: r.folder for r in rows}
        return -1, dict.fromkeys(range(self._buckets))

    def last_batch(self) -> int:
        return self._newest()[0]

    def _read(self, folders: dict[int, str | None]) -> DataFrame:
        paths = [f"{self.root}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items() if folder]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(self._newest()[1])

    def merge(self, changes: DataFrame, batch: int, pick: Callable[[DataFrame], DataFrame]) -> int:
        """Apply the rows of a batch; return the number of buckets rewritten.

        ``pick`` reduces rows to one per key, and never to none. It gets the
        changes, then what is left of them with the stored rows of the touched
        buckets. A batch that was applied before changes nothing.
        """
        last, folders = self._newest()
        if batch <= last:
            return 0
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(len(folders))).cast("int")
        changes = pick(changes.select(*self.schema.names)).select(*self.schema.names).persist()
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        before = {b: folders[b] for b in touched}
        if touched:
            folder = f"{batch}-{uuid.uuid4().hex[:12]}"
            rows = pick(self._read(before).unionByName(changes)).select(*self.schema.names)
            # a bucket is rewritten whole, so one task writes its one file
            (rows.withColumn("bucket", bucket).repartition(len(touched), "bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}"))
            folders.update(dict.fromkeys(touched, folder))
            self._made.add(folder)
        changes.unpersist()
        placed = self.spark.createDataFrame([*folders.items()], "bucket int, folder string")
        placed.coalesce(1).write.mode("append").parquet(f"{self.root}/maps/batch={batch}")
        self._clean(batch, before)
        return len(touched)

    def _clean(self, batch: int, replaced: dict[int, str | None]) -> None:
        """Remove files of this object that were replaced a batch ago; readers may still use those replaced just now."""
        for b, folder in self._stale.items():
            if folder in self._made:
                self._files().delete(self._path("data", folder, f"bucket={b}"), True)
        self._stale = replaced
        self._maps.append(batch)
        if len(self._maps) > 2:
            self._files().delete(self._path("maps", f"batch={self._maps.pop(0)}"), True)
