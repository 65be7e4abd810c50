"""Running streams to completion, checkpoint checks and per-batch progress reports."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger("tidemark.streaming")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def check_checkpoint(spark: SparkSession, checkpoint: str, starting: str = "earliest") -> bool:
    """True when a checkpoint exists (the stream resumes from it).

    A start position of 'earliest' is ignored once a checkpoint exists; that
    is logged as a warning so a rerun meant as a full reload is noticed.
    """
    if starting != "earliest":
        raise ValueError("a stream over files can only start from 'earliest'")
    exists = path_exists(spark, f"{checkpoint}/offsets")
    if exists:
        log.warning("checkpoint %s exists: resuming from it, the 'earliest' start is ignored", checkpoint)
    return exists


def batch_report(query: StreamingQuery) -> list[dict]:
    """Rows per micro-batch of a finished query, from its recent progress."""
    out = []
    for p in query.recentProgress:
        dropped = sum((s.get("numRowsDroppedByWatermark") or 0) for s in p.get("stateOperators", []))
        out.append({"batch_id": p["batchId"], "input_rows": p["numInputRows"], "dropped_late": dropped,
                    "watermark": p.get("eventTime", {}).get("watermark")})
    return out


def drain(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query to finish; raise its error; return the batch report."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    report = batch_report(query)
    for b in report:
        log.info("stream %s batch %s: %s rows in, %s dropped late", query.name, b["batch_id"],
                 b["input_rows"], b["dropped_late"])
    return report
