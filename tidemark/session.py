"""Session helpers: UTC pinning, checkpoint roots and per-run scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC because every date in the data model
    is a UTC calendar date unless a job says otherwise.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # checkpoint files of frames that went out of scope are removed by Spark's cleaner
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates in the model are UTC dates)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # a JSON object that repeats a name is still an object
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    local master with nothing configured, a fresh folder under the system temp
    directory is created and registered; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}-{uuid.uuid4().hex[:12]}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored rows.

    Used before an operator that reads its input in two branches (rows and a
    per-chunk summary joined back): without it every branch recomputes the
    whole upstream lineage, and chained operators multiply that work. The rows
    go to a reliable checkpoint under the shared checkpoint folder, so a lost
    executor does not lose them.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
