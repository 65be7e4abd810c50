"""Streams drained with availableNow equal the batch result, and resume from their checkpoint."""

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir, diff, rows_of_spark
from tidemark.jobs import JOBS
from tidemark.operators.latest import latest_by
from tidemark.plans import market
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.streams import folder_stream
from tidemark.sources.tables import BARS, read_table
from tidemark.streaming.market import append_first_copies, stored_trades, write_candles, write_newer_bars


def test_trade_dedup_stream_keeps_first_delivery(spark):
    got = JOBS["stream_trade_dedup"](spark, data_dir("sf0.01"))
    trades = read_table(spark, data_dir("sf0.01"), "trades")
    want = market.earliest_by(trades, ["trade_id"], ["ingest_ts"],
                              payload=["symbol", "trade_time", "price", "quantity", "side", "ingest_ts"])
    assert not diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_stream_candles_equal_batch_for_closed_minutes(spark):
    got = JOBS["stream_trade_candles"](spark, data_dir("sf0.01"))
    trades = read_table(spark, data_dir("sf0.01"), "trades")
    wm = trades.select(F.max(F.when(F.col("trade_time") < 10 ** 12, F.col("trade_time") * 1000)
                             .otherwise(F.col("trade_time")))).first()[0] - 60_000
    want = market.minute_candles_from_trades(trades).filter(F.col("time") + 60_000 <= wm)
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def _minute_trades(spark, count=5_000):
    at = F.col("id") * 60_000 + 1_700_000_000_000
    return spark.range(count).select(
        F.col("id").alias("trade_id"), F.lit("QXV").alias("symbol"), at.alias("trade_time"), F.lit(10.0).alias("price"),
        F.lit(1).cast("long").alias("quantity"), F.lit("B").alias("side"), F.timestamp_millis(at).alias("ingest_ts"))


def test_candles_of_many_files_are_built_in_several_batches(spark, tmp_path):
    _minute_trades(spark).repartition(2_000).write.parquet(f"{tmp_path}/trades")  # each file spans all of the time
    trades = spark.read.parquet(f"{tmp_path}/trades")
    candles = spark.read.parquet(write_candles(trades, str(tmp_path), rows_per_range=1_000))
    assert candles.agg(F.sum("trades"), F.count("time")).first() == (4_998, 4_998)  # the last two minutes are still open
    assert len(os.listdir(f"{tmp_path}/staged")) >= 5
    batches = [b for b in os.listdir(f"{tmp_path}/checkpoint/commits") if b.isdigit()]
    assert len(batches) >= 5


def test_batches_look_for_copies_only_in_near_hours(spark, tmp_path):
    table = str(tmp_path / "trades")
    append = append_first_copies(table)
    trades = _minute_trades(spark, 600)  # ten hours
    later = (F.col("ingest_ts") + F.expr("interval 5 minutes")).alias("ingest_ts")
    again = trades.where("trade_id >= 290").select(*[c for c in trades.columns if c != "ingest_ts"], later)
    append(trades.where("trade_id < 300"), 0)
    append(again, 1)
    append(again, 1)
    got = stored_trades(spark, table)
    assert got.count() == got.select("trade_id").distinct().count() == 600
    first = 1_700_000_000_000 // 3_600_000
    near = stored_trades(spark, table, first, first + 1)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*arrival_hour", plan)


def test_of_copies_at_one_instant_the_priced_one_counts(spark, tmp_path):
    trade = _minute_trades(spark, 1)
    append_first_copies(f"{tmp_path}/trades")(trade.withColumn("price", F.lit(None).cast("double")).unionByName(trade), 0)
    assert [r.price for r in stored_trades(spark, f"{tmp_path}/trades").collect()] == [10.0]


def _newest(rows):
    return latest_by(rows, ["k"], ["v"], payload=["v"])


def test_keyed_table_rewrites_touched_buckets_only(spark, tmp_path):
    schema = "k string, v long"
    table = KeyedTable(spark, str(tmp_path), ["k"], schema, buckets=8)
    assert table.read().count() == 0 and table.last_batch() == -1
    rows = spark.range(200).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(5).cast("long").alias("v"))
    assert table.merge(rows, 0, _newest) == 8
    assert table.merge(rows.limit(0), 1, _newest) == 0
    before = {f for f in table.read().inputFiles()}
    change = spark.createDataFrame([("k7", 9), ("k7", 8)], schema)
    assert table.merge(change, 2, _newest) == 1
    after = {f for f in table.read().inputFiles()}
    assert len(before - after) == len(after - before) == 1
    assert table.merge(spark.createDataFrame([("k7", 1), ("k8", 99)], schema), 2, _newest) == 0  # a replay changes nothing
    reopened = KeyedTable(spark, str(tmp_path), ["k"], schema, buckets=3)  # the table keeps its own number
    assert reopened.merge(spark.createDataFrame([("k7", 6), ("new", 1)], schema), 3, _newest) in (1, 2)
    got = {r.k: r.v for r in reopened.read().collect()}
    assert len(got) == 201 and got["k7"] == 9 and got["new"] == 1 and got["k8"] == 5


def test_latest_tick_table_equals_batch(spark):
    from tidemark.streaming.market import fresh_trades
    got = JOBS["stream_latest_tick"](spark, data_dir("sf0.01"))
    t = fresh_trades(read_table(spark, data_dir("sf0.01"), "trades"))
    want = market.latest_by(t, ["symbol"], ["trade_time", "trade_id"],
                            payload=["trade_id", "price", "quantity", "side", "trade_time"])
    want = want.select("symbol", "trade_id", "price", "quantity", "side", F.timestamp_millis("trade_time"))
    assert not diff(rows_of_spark(got), rows_of_spark(want))


@pytest.mark.parametrize("table, jobs", [
    ("trades", ["stream_trade_candles", "stream_trade_dedup", "stream_latest_tick"]), ("bars", ["stream_monotonic_bars"]),
    ("retail_messages", ["bronze_ingest_retail", "bronze_stream_fleet", "customer_current_upsert"])])
def test_tables_of_part_files_are_streamed_whole(spark, tmp_path, table, jobs):
    read_table(spark, data_dir("sf0.001"), table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in jobs:
        want = rows_of_spark(JOBS[job](spark, data_dir("sf0.001")))
        assert want and not diff(rows_of_spark(JOBS[job](spark, str(tmp_path))), want)


def test_rising_bars_pass_once_also_after_a_restart(spark, tmp_path):
    minute = F.col("id") * 60_000 + 1_700_000_000_000
    bars = spark.range(25_000).select(
        F.lit("qxv ").alias("symbol"), minute.alias("time"), *[F.lit(10_000.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"), F.lit("1").alias("resolution"), F.lit("feed_b").alias("source"),
        F.timestamp_millis(minute).alias("ingest_ts"))
    late = bars.where("id % 100 = 0").withColumn("ingest_ts", F.current_timestamp())

    def land(rows):
        rows.write.mode("append").parquet(f"{tmp_path}/landing")
        source = folder_stream(spark, f"{tmp_path}/landing", BARS, max_files_per_trigger=None)
        return spark.read.parquet(write_newer_bars(source, str(tmp_path)))

    assert land(bars.where("id < 20000").orderBy(F.rand(3))).count() == 20_000
    got = land(late.unionByName(bars.where("id >= 20000")))  # of the late ones, those up to the last bar before are old
    assert got.count() == got.select("time").distinct().count() == 25_000
    assert land(late).count() == 25_000
    assert got.select("symbol", "close").distinct().collect() == [("QXV", 10.0)]


def test_every_batch_is_logged(spark):
    got = JOBS["stream_batch_log"](spark, data_dir("sf0.001"))
    rows = {r.stream: r for r in got.groupBy("stream").agg(F.sum("input_rows").alias("rows"), F.count("duration_ms").alias("n")).collect()}
    assert rows["bronze_retail"].rows == read_table(spark, data_dir("sf0.001"), "retail_messages").count()
    assert rows["trade_candles"].rows == read_table(spark, data_dir("sf0.001"), "trades").count()
    assert got.count() == got.select("run_id", "batch_id").distinct().count()
