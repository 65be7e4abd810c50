"""Batch sinks: snapshot replace, append, good and rejected rows in one pass, dynamic partition overwrite, insert-new-only, compaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the whole table at ``path``; returns rows written (counted while writing)."""
    obs = Observation("snapshot")
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get.get("rows", 0))


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    obs = Observation("append")
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get.get("rows", 0))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    obs = Observation("partitions")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(path))
    return int(obs.get.get("rows", 0))


def clustered(df: DataFrame, cluster_by: str, sort_by: Sequence[str]) -> DataFrame:
    """Rows in ranges of ``cluster_by`` and the sort columns, sorted inside each file (min/max skipping).

    The ranges come from a sample, so a value with many rows spreads over
    several files, each with its own stretch of the sort columns.
    """
    return df.repartitionByRange(cluster_by, *sort_by).sortWithinPartitions(cluster_by, *sort_by)


def write_split(df: DataFrame, path: str, rejected: Column) -> tuple[DataFrame, DataFrame]:
    """Write good and rejected rows to two tables in one pass; return frames that read them, the good ones first.

    The tables are ``part=good`` and ``part=rejected`` under ``path``. A null verdict counts as good.
    """
    obs = Observation("split")
    part = F.when(rejected, "rejected").otherwise("good")
    (df.withColumn("part", part).observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("part") == "rejected").alias("rejected"))
     .write.mode("append").partitionBy("part").parquet(path))
    log.info("%s: %d rows written, %d of them rejected", path, obs.get["rows"], obs.get["rejected"])
    stored = df.sparkSession.read.schema(T.StructType([*df.schema, T.StructField("part", T.StringType())])).parquet(path)
    good, bad = (stored.filter(F.col("part") == p).drop("part") for p in ("good", "rejected"))
    return good, bad


def insert_new(spark: SparkSession, df: DataFrame, path: str, key: str) -> dict:
    """Create the table if missing, else append only rows whose ``key`` is not stored yet.

    Returns {'new': rows inserted, 'skipped': rows already present}.
    """
    seen, added = Observation("seen"), Observation("added")
    fresh = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if _exists(spark, path):
        fresh = fresh.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(df.columns)
    fresh.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    new = int(added.get.get("rows", 0))
    return {"new": new, "skipped": int(seen.get.get("rows", 0)) - new}


def compact(spark: SparkSession, src: str, dst: str, dedup, cluster_by: str = "symbol",
            sort_by: Sequence[str] = ("time",)) -> dict:
    """Rewrite table ``src`` into ``dst`` de-duplicated by ``dedup`` (a DataFrame -> DataFrame
    function), clustered and sorted; nothing is written when the input is empty.

    Returns {'rows_before', 'rows_after'}; both are counted during the single write pass.
    """
    data = spark.read.parquet(src)
    before = Observation("before")
    after = Observation("after")
    counted = data.observe(before, F.count(F.lit(1)).alias("rows"))
    out = clustered(dedup(counted), cluster_by, list(sort_by)).observe(after, F.count(F.lit(1)).alias("rows"))
    if data.isEmpty():
        return {"rows_before": 0, "rows_after": 0, "written": False}
    out.write.mode("overwrite").parquet(dst)
    return {"rows_before": int(before.get["rows"]), "rows_after": int(after.get["rows"]), "written": True}
