"""Trade and bar streams: closed one-minute candles, latest tick table, trade de-duplication,
monotonic bar filter."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.columns import clean_symbol, epoch_ms
from ..operators.latest import earliest_by, latest_by
from ..plans.market import normalize_bars
from ..session import run_folder
from ..sources.keyed import KeyedTable
from ..sources.streams import folder_stream, table_stream
from ..sources.tables import SCHEMAS
from .runner import drain, path_exists

CANDLE_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume", "trades"]
TRADE_COLUMNS = ["trade_id", "symbol", "trade_time", "price", "quantity", "side", "ingest_ts"]
LIVE_BAR_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume", "ingest_ts"]
STALE_SECONDS = 300
TICKS = "symbol string, trade_id long, price double, quantity long, side string, trade_time long"
HOUR_MS = 3_600_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def candle_stream(trades: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Closed one-minute candles on event time from a stream that holds each trade once.

    The watermark is the latest trade time minus ``delay``.
    """
    t = trades.withColumn("trade_time", epoch_ms("trade_time")).withColumn("ev", F.timestamp_millis("trade_time"))
    t = t.withWatermark("ev", delay)
    t = t.filter(F.col("trade_id").isNotNull() & (F.col("price") > 0)).withColumn("symbol", clean_symbol("symbol"))
    g = t.groupBy("symbol", F.window("ev", "1 minute").alias("w")).agg(
        F.min(F.struct("trade_time", "trade_id", "price")).getField("price").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(F.struct("trade_time", "trade_id", "price")).getField("price").alias("close"),
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return g.select("symbol", F.unix_millis(F.col("w.start")).alias("time"), "open", "high", "low", "close",
                    "volume", "trades")


def stored_trades(spark: SparkSession, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Trades of a de-duplicated table, or only those that arrived in the hours from ``first`` to ``last``."""
    stored = spark.read.schema(T.StructType([*SCHEMAS["trades"], T.StructField("arrival_hour", T.LongType())])).parquet(table)
    if first is not None:
        stored = stored.filter(F.col("arrival_hour").between(first, last))
    return stored.select(*TRADE_COLUMNS)


def append_first_copies(table: str, delay_minutes: int = 10):
    """foreachBatch function: of each trade_id the earliest copy of the batch, unless the table has the trade.

    The table is partitioned by hour of arrival. Copies of a trade arrive at most
    ``delay_minutes`` apart, so a batch looks for earlier ones only in the hours
    that its own arrivals and that delay reach.
    """
    hour = F.floor(F.unix_millis("ingest_ts") / HOUR_MS)

    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # among copies that arrive at one instant, one with a price wins
        first = earliest_by(batch.select(*TRADE_COLUMNS), ["trade_id"], ["ingest_ts", F.col("price").isNull()], payload=TRADE_COLUMNS[1:])
        if path_exists(spark, table):
            low, high = batch.agg(F.min(F.unix_millis("ingest_ts")), F.max(F.unix_millis("ingest_ts"))).first()
            if low is None:
                return
            reach = delay_minutes * 60_000
            near = stored_trades(spark, table, (low - reach) // HOUR_MS, (high + reach) // HOUR_MS)
            first = first.join(near.select("trade_id"), "trade_id", "left_anti")
        first.withColumn("arrival_hour", hour).hint("rebalance", "arrival_hour").write.mode("append").partitionBy("arrival_hour").parquet(table)
    return append


def dedup_trades(trades: DataFrame, root: str) -> str:
    """Run the de-duplication of a trade stream until it is drained; return the path of its table."""
    drain(trades.writeStream.foreachBatch(append_first_copies(f"{root}/trades"))
          .option("checkpointLocation", f"{root}/trades-checkpoint").trigger(availableNow=True).start())
    return f"{root}/trades"


def stage_by_time(trades: DataFrame, path: str, rows_per_range: int) -> list[int]:
    """Write trades in ranges of whole hours of trade time, ``range=<n>``; return the numbers in order of time.

    Hours are joined until a range has ``rows_per_range`` rows. Their list is
    bounded by the calendar, so it can be dealt out on the driver.
    """
    spark = trades.sparkSession
    hour = F.floor(epoch_ms("trade_time") / HOUR_MS)
    ranges, rows = [], rows_per_range
    for r in trades.groupBy(hour.alias("hour")).count().orderBy("hour").collect():
        number, rows = (len({n for _, n in ranges}), 0) if rows >= rows_per_range else (ranges[-1][1], rows)
        ranges.append((r.hour, number))
        rows += r["count"]
    of_hour = F.broadcast(spark.createDataFrame(ranges, "hour long, range int"))
    (trades.withColumn("hour", hour).join(of_hour, "hour").drop("hour").hint("rebalance", "range")
     .write.partitionBy("range").parquet(path))
    return sorted({n for _, n in ranges})


def write_candles(trades: DataFrame, root: str, rows_per_range: int = 200_000_000) -> str:
    """Build closed candles from trades that each occur once, read as a stream in order of time; return their path.

    Files of a stored table can span much of its time, and the watermark of a
    first batch would drop the trades of the next. So the trades are staged by
    time, and one stream, resumed from its checkpoint, takes range after range.
    Between two ranges its state holds the open minutes only.
    """
    for n in stage_by_time(trades, f"{root}/staged", rows_per_range):
        staged = folder_stream(trades.sparkSession, f"{root}/staged/range={n}", trades.schema, max_files_per_trigger=None)
        drain(_to_table(candle_stream(staged), root, "trade_candles"))
    return f"{root}/table"


def fresh_trades(trades: DataFrame, stale_seconds: int = STALE_SECONDS) -> DataFrame:
    """Cleaned trades that are not stale replays (ingest within ``stale_seconds`` of trade time)."""
    t = trades.select("trade_id", clean_symbol("symbol").alias("symbol"), epoch_ms("trade_time").alias("trade_time"),
                      "price", "quantity", "side", "ingest_ts")
    age = F.abs(F.unix_millis("ingest_ts") - F.col("trade_time"))
    return t.filter(F.col("price").isNotNull() & (F.col("price") > 0) & (age <= stale_seconds * 1000))


def latest_tick_upsert(table: KeyedTable):
    """foreachBatch function keeping one row per symbol: the highest (trade_time, trade_id)."""
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.merge(fresh_trades(batch), epoch_id,
                    lambda rows: latest_by(rows, ["symbol"], ["trade_time", "trade_id"], payload=["trade_id", "price", "quantity", "side", "trade_time"]))
    return upsert


class RisingTimes(StatefulProcessor):
    """Passes a symbol's row only if its time is above all that came before it; the highest time is kept as state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._last = handle.getValueState("last", "time long")

    def handleInputRows(self, key, rows: Iterator, timerValues) -> Iterator:
        import pandas as pd

        # rows of one batch count in order of arrival, which the shuffle by symbol has mixed up
        bars = pd.concat(rows).sort_values(["ingest_ts", "time"], kind="stable")
        last = self._last.get()[0] if self._last.exists() else 0
        before = bars["time"].cummax().shift(fill_value=0).clip(lower=last)
        self._last.update((max(last, int(bars["time"].max())),))
        yield bars[bars["time"] > before]

    def close(self) -> None:
        pass


def newer_bars(bars: DataFrame) -> DataFrame:
    """One-minute bars of a stream that are newer than all that their symbol had before.

    A symbol has one bar a minute, so its rows of a batch are few. The state is
    one number per symbol.
    """
    rows = normalize_bars(bars.filter(F.col("resolution") == "1")).select(*LIVE_BAR_COLUMNS)
    return rows.groupBy("symbol").transformWithStateInPandas(RisingTimes(), rows.schema, "Append", "None")


def write_newer_bars(bars: DataFrame, root: str) -> str:
    """Append the newer bars of a stream to a table until the stream is drained; return the path of the table."""
    spark = bars.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a stream keeps the kind of store that it is started with
    try:
        query = _to_table(newer_bars(bars), root, "newer_bars")
    finally:
        spark.conf.set(STATE_STORE, before)
    drain(query)
    return f"{root}/table"


# --------------------------------------------------------------------------- job entry points

def _to_table(stream: DataFrame, root: str, name: str, mode: str = "append"):
    return (stream.writeStream.queryName(name).format("parquet").outputMode(mode).option("path", f"{root}/table")
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def stream_trade_candles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "trade_candles")
    trades = stored_trades(spark, dedup_trades(table_stream(spark, base_dir, "trades"), root))
    return spark.read.parquet(write_candles(trades, root)).select(*CANDLE_COLUMNS)


def stream_trade_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "trade_dedup")
    return stored_trades(spark, dedup_trades(table_stream(spark, base_dir, "trades"), root))


def stream_latest_tick_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "latest_tick")
    table = KeyedTable(spark, f"{root}/table", ["symbol"], TICKS, buckets=16)
    q = (table_stream(spark, base_dir, "trades").writeStream.foreachBatch(latest_tick_upsert(table))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    drain(q)
    return table.read().select("symbol", "trade_id", "price", "quantity", "side",
                               F.timestamp_millis("trade_time").alias("trade_time"))


def stream_monotonic_bars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "monotonic_bars")
    return spark.read.parquet(write_newer_bars(table_stream(spark, base_dir, "bars"), root)).select(*LIVE_BAR_COLUMNS)
