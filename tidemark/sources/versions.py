"""Versioned tables on plain Parquet: one folder per version plus a commit log.

Layout under ``root``: ``v=<n>/`` holds the files of version n and
``_commits/`` holds one small Parquet file per commit (version, committed_at,
rows, operation, expired). A new version is always written to a new folder,
so a job never overwrites the data it is reading. Readers pick a version by
number or by time; expiry marks versions in the log, and folders written by
the same ``VersionedTable`` object are removed from storage as well.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("expired", T.BooleanType()),
])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[int] = set()

    # ------------------------------------------------------------------ log
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def log(self) -> DataFrame:
        """Commit log with the latest state of each version (expired or not)."""
        if not self._fs_exists(self._log_path()):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        raw = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log_path())
        last = raw.groupBy("version").agg(F.max(F.struct(F.col("expired").cast("int").alias("expired"), "committed_at", "rows",
                                                            "operation")).alias("m"))
        first = raw.groupBy("version").agg(F.min("committed_at").alias("committed_at"))
        return (last.join(first, "version")
                .select("version", "committed_at", F.col("m.rows").alias("rows"),
                        F.col("m.operation").alias("operation"), (F.col("m.expired") == 1).alias("expired")))

    def versions(self) -> DataFrame:
        """Live (not expired) versions, oldest first."""
        return self.log().filter(~F.col("expired")).orderBy("version")

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())

    def latest_version(self, below: int | None = None) -> int | None:
        v = self.versions()
        if below is not None:
            v = v.filter(F.col("version") < below)
        r = v.agg(F.max("version")).first()[0]
        return None if r is None else int(r)

    # ------------------------------------------------------------------ write
    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def stage(self, df: DataFrame, version: int | None = None,
              partition_by: list[str] | None = None) -> tuple[int, int]:
        """Write ``df`` as the folder of a new version without logging it.

        Readers see only logged versions, so a staged folder stays invisible
        until ``publish``; a check can read it back first. Returns
        (version, rows written), the rows counted during the write.
        """
        if version is None:
            cur = self.latest_version()
            version = 0 if cur is None else cur + 1
        obs = Observation(f"stage_{version}")
        w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path_of(version))
        self._written.add(version)
        return version, int(obs.get.get("rows", 0))

    def publish(self, version: int, rows: int, operation: str = "write") -> int:
        """Log a staged version, making it the newest readable one."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append_log([(version, now, rows, operation, False)])
        return version

    def commit(self, df: DataFrame, version: int | None = None, operation: str = "write",
               partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version (or re-write ``version`` idempotently) and log it."""
        version, rows = self.stage(df, version, partition_by)
        return self.publish(version, rows, operation)

    # ------------------------------------------------------------------ read
    def read(self, version: int | None = None, as_of: str | None = None) -> DataFrame:
        """Version ``version``, or the newest live version committed at or before ``as_of``, or the newest."""
        v = self.versions()
        if version is not None:
            chosen = version
        else:
            if as_of is not None:
                v = v.filter(F.col("committed_at") <= F.to_timestamp(F.lit(as_of)))
            r = v.agg(F.max("version")).first()[0]
            if r is None:
                raise ValueError("no version matches")
            chosen = int(r)
        return self.spark.read.parquet(self.path_of(chosen))

    # ------------------------------------------------------------------ expire
    def expire(self, older_than: str, keep_last: int = 1) -> list[int]:
        """Expire versions committed before ``older_than`` that are not among the last ``keep_last``."""
        live = self.versions().orderBy(F.col("version").desc()).collect()
        keep = {r.version for r in live[:keep_last]}
        cutoff = dt.datetime.fromisoformat(older_than)
        gone = [r for r in live if r.version not in keep and r.committed_at < cutoff]
        if not gone:
            return []
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append_log([(r.version, now, r.rows, "expire", True) for r in gone])
        for r in gone:
            if r.version in self._written:
                self._remove(self.path_of(r.version))
        return [r.version for r in gone]

    def _remove(self, path: str) -> None:
        """Delete a version folder this object wrote (any Hadoop file system)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
