"""A table of all micro-batches of the streams: rows read, rows dropped as late, and duration."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ..session import run_folder
from ..sources.tables import read_table
from . import bronze, market

_ROW = ("stream string, run_id string, batch_id long, started_at string, input_rows long, dropped_late long, duration_ms long, "
        "watermark string")


class BatchLog(StreamingQueryListener):
    """Appends one row per micro-batch of every stream of a session to a table.

    Spark itself remembers only the last batches of a stream. Rows are written
    when ``every`` of them are there and when a stream ends. Use it as a context:
    it listens inside, and on leaving waits for the last reports.
    """

    def __init__(self, spark: SparkSession, path: str, every: int = 100):
        self._spark, self.path, self._every = spark, path, every
        self._rows: list[tuple] = []
        self._running: set[str] = set()
        self._changed = threading.Condition()

    def __enter__(self) -> "BatchLog":
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        with self._changed:
            self._changed.wait_for(lambda: not self._running, timeout=60)
        self._spark.streams.removeListener(self)
        self._write(least=1)

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = sum(s.numRowsDroppedByWatermark or 0 for s in p.stateOperators)
        with self._changed:
            self._rows.append((p.name or str(p.id), str(p.runId), p.batchId, p.timestamp, p.numInputRows, late, p.batchDuration,
                               (p.eventTime or {}).get("watermark")))
        self._write(least=self._every)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._write(least=1)
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def _write(self, least: int) -> None:
        with self._changed:
            if len(self._rows) < least:
                return
            rows, self._rows = self._rows, []
        self._spark.createDataFrame(rows, _ROW).coalesce(1).write.mode("append").parquet(self.path)


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ROW).parquet(path).withColumns(
        {"started_at": F.to_timestamp("started_at"), "watermark": F.to_timestamp("watermark")})


def stream_batch_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches of the bronze ingest of retail messages and of the trade candles."""
    root = run_folder(spark, "batch_log")
    with BatchLog(spark, f"{root}/log"):
        bronze.ingest_retail(spark, base_dir, f"{root}/bronze", f"{root}/bronze-checkpoint")
        market.write_candles(read_table(spark, base_dir, "trades"), root)
    return read_batch_log(spark, f"{root}/log")
