"""Write-path jobs for the market tables: bronze bar append, timeframe tables, gold partitions,
one-minute rebuild, compaction and versioned snapshots with time travel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.candles import TIMEFRAMES, resample_all
from ..session import run_folder
from ..sources.keyed import KeyedTable
from ..sources.sinks import append, clustered, compact, overwrite_partitions, write_snapshot
from ..sources.tables import Catalog
from ..sources.versions import VersionedTable
from . import market

log = logging.getLogger(__name__)


def append_clean_bars(bars: DataFrame, root: str) -> dict:
    """Clean bars appended to ``root`` partitioned by resolution; rows with bad time counted."""
    bad = Observation("bad_time")
    counted = bars.observe(bad, F.count_if(F.col("time").isNull() | (F.col("time") <= 0)).alias("bad_time"))
    rows = append(market.clean_bars(counted), root, ["resolution"])
    return {"rows": rows, "bad_time_rows": int(bad.get.get("bad_time", 0))}


class BarLog:
    """Bars stored in appends, with the newest bar time of every symbol and resolution beside them.

    The marks are a small table of their own, so an append reads no stored bars.
    They are written last and number the appends: one that was cut short before
    that is done again under its number, and readers don't see it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._bars = VersionedTable(spark, f"{root}/bars")
        self._marks = KeyedTable(spark, f"{root}/marks", ["symbol", "resolution"], "symbol string, resolution string, time long", buckets=16)

    @property
    def started(self) -> bool:
        return self._marks.last_batch() >= 0

    def mark(self, bars: DataFrame) -> None:
        """Raise the marks to the newest bars of a table that is stored elsewhere."""
        self._marks.merge(bars, self._marks.last_batch() + 1, _newest_times)

    def append(self, bars: DataFrame) -> DataFrame:
        """Store the bars above their marks, each once; return what was stored."""
        marks = self._marks.read().withColumnRenamed("time", "mark")
        fresh = bars.dropDuplicates().join(marks, ["symbol", "resolution"], "left").filter("mark is null or time > mark")
        number, rows = self._bars.stage(fresh.select(*market.BAR_COLUMNS), self._marks.last_batch() + 1)
        stored = self._bars.spark.read.schema(fresh.select(*market.BAR_COLUMNS).schema).parquet(self._bars.path_of(number))
        if rows:
            self._bars.publish(number, rows, "append")
            self._marks.merge(stored, number, _newest_times)
        return stored

    def read(self) -> DataFrame:
        """All stored bars."""
        last = self._marks.last_batch()
        numbers = [r.version for r in self._bars.versions().collect() if r.version <= last]
        return self._bars.spark.read.parquet(*[self._bars.path_of(n) for n in numbers])


def _newest_times(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "resolution").agg(F.max("time").alias("time"))


def append_new_bars(bars: DataFrame, store: BarLog, cutoff: str = "2025-01-02 12:00:00") -> DataFrame:
    """Append the bars fetched since ``cutoff`` that are newer than what their symbol had; return those appended.

    Bars fetched before count as stored. They are read once, to set the first marks.
    """
    new = F.col("ingest_ts") >= F.to_timestamp(F.lit(cutoff))
    if not store.started:
        store.mark(market.normalize_bars(bars.filter(~new)))
    return store.append(market.normalize_bars(bars.filter(new)))


def write_timeframes(minute: DataFrame, root: str) -> int:
    """All coarser timeframes in one pass; each ``timeframe=<label>`` folder is one table."""
    c = resample_all(minute.select("symbol", "time", "open", "high", "low", "close", "volume"), TIMEFRAMES)
    return write_snapshot(clustered(c, "symbol", ["timeframe", "time"]), root, ["timeframe"])


def write_gold(gold: DataFrame, path: str) -> int:
    """Replace the trade dates that ``gold`` has, each date's file sorted by symbol; an empty input replaces nothing."""
    out = gold.repartition("trade_date").sortWithinPartitions("trade_date", "symbol")
    return overwrite_partitions(out, path, ["trade_date"])


def refresh_gold(bars: DataFrame, securities: DataFrame, path: str, as_of: str = "2024-12-31", days: int = 5) -> int:
    """Replace only the last ``days`` trade-date partitions of the gold table."""
    return write_gold(market.gold_window(bars, securities, as_of, days), path)


def rebuild_minute_tables(spark: SparkSession, bars: DataFrame, root: str) -> dict:
    """Rewrite the one-minute table (highest-volume copy per minute) and recompute the coarser tables."""
    source = bars.filter((F.col("resolution") == "1") & (F.col("source") == market.PRIMARY_FEED))
    if source.isEmpty():
        return {"rows_before": 0, "kept": 0, "removed": 0, "written": False}
    before = Observation("rows_before")
    kept = write_snapshot(market.minute_bar_dedup(source.observe(before, F.count(F.lit(1)).alias("n"))),
                          f"{root}/bars_1m")
    n = int(before.get["n"])
    write_timeframes(spark.read.parquet(f"{root}/bars_1m"), f"{root}/candles")
    return {"rows_before": n, "kept": kept, "removed": n - kept, "written": True}


# Key of each table compacted by the maintenance job, and the column that picks the copy kept
# among rows sharing that key (bars keep the highest-volume copy instead).
COMPACTION_KEYS = {
    "bars": (("symbol", "resolution", "source", "time"), None),
    "quotes": (("symbol", "board_id", "ingest_ts"), "ingest_ts"),
    "securities": (("symbol", "board_id", "trade_date", "sent_at"), "sent_at"),
}


def _dedup_for(name: str):
    key, newest = COMPACTION_KEYS[name]
    if newest is None:
        return lambda df: market.compact_bars(df, key)
    return lambda df: market.latest_by(df, list(key), [newest], payload=[c for c in df.columns if c not in key])


def compact_tables(spark: SparkSession, pairs: list[tuple[str, str, str]]) -> list[dict]:
    """Compact each (table name, source path, target path) with that table's own key."""
    out = []
    for name, src, dst in pairs:
        key = COMPACTION_KEYS[name][0]
        sort = ["time"] if "time" in key else [k for k in key if k != "symbol"]
        out.append({"table": name, **compact(spark, src, dst, _dedup_for(name), "symbol", sort)})
    return out


def snapshot_versions(spark: SparkSession, bars: DataFrame, root: str, cutoff: str = "2025-01-02 00:00:00") -> DataFrame:
    """Keep clean-bar snapshots as versions: v0 = bars fetched before ``cutoff``, v1 = all bars;
    expire everything but the newest version; return the commit log."""
    table = VersionedTable(spark, root)
    table.commit(market.clean_bars(bars.filter(F.col("ingest_ts") < F.to_timestamp(F.lit(cutoff)))), 0, "backfill")
    table.commit(market.clean_bars(bars), 1, "refresh")
    table.expire("9999-12-31 00:00:00", keep_last=1)
    return table.log().orderBy("version")


# --------------------------------------------------------------------------- job entry points

def _stored(like: DataFrame, path: str) -> DataFrame:
    """A stored table with the columns of the frame that was written to it."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(like.columns)


def bars_clean_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bar table, partitioned by resolution, after appending all clean bars."""
    bars, path = Catalog(spark, base_dir).bars, f"{run_folder(spark, 'bars')}/bars"
    counts = append_clean_bars(bars, path)
    log.info("%s: %d bars written, %d without a valid time", path, counts["rows"], counts["bad_time_rows"])
    return _stored(market.clean_bars(bars), path)


def candles_resample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candle tables, one per timeframe, made from the one-minute bars."""
    bars, path = Catalog(spark, base_dir).bars, f"{run_folder(spark, 'candles')}/candles"
    write_timeframes(market.minute_bars(bars), path)
    return _stored(market.candles_resample(bars), path)


def minute_bar_dedup_rebuild_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute table after its rebuild; the coarser tables lie beside it."""
    bars, root = Catalog(spark, base_dir).bars, run_folder(spark, "minute_rebuild")
    counts = rebuild_minute_tables(spark, bars, root)
    log.info("%s: %d rows before, %d kept, %d removed", root, counts["rows_before"], counts["kept"], counts["removed"])
    kept = market.minute_bar_dedup(bars)
    return _stored(kept, f"{root}/bars_1m") if counts["written"] else kept


def gold_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold table, partitioned by trade date."""
    raw, path = Catalog(spark, base_dir), f"{run_folder(spark, 'gold')}/daily"
    gold = market.gold_daily_summary(raw.bars, raw.securities)
    write_gold(gold, path)
    return _stored(gold, path)


def gold_incremental_refresh_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The newest days of the gold table at ``path`` (a new one if not given) after replacing them; other days stay."""
    raw, path = Catalog(spark, base_dir), path or f"{run_folder(spark, 'gold')}/daily"
    days = market.gold_window(raw.bars, raw.securities)
    refresh_gold(raw.bars, raw.securities, path)
    first, last = market.window_days()
    return _stored(days, path).filter(F.col("trade_date").between(first, last))


def bars_incremental_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return append_new_bars(Catalog(spark, base_dir).bars, BarLog(spark, run_folder(spark, "bar_log")))


def table_time_travel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_versions(spark, Catalog(spark, base_dir).bars, run_folder(spark, "bars_versions"))
