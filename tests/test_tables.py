"""Write paths: versioned tables, insert-new-only, gold partitions, silver build order and key checks."""

import os
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from tidemark.plans import market, star, tables
from tidemark.sources.sinks import clustered, insert_new
from tidemark.sources.tables import read_table
from tidemark.sources.versions import VersionedTable


def test_versioned_table_time_travel_and_expiry(spark):
    root = tempfile.mkdtemp(prefix="run-")
    t = VersionedTable(spark, os.path.join(root, "t"))
    assert t.commit(spark.range(3)) == 0
    assert t.commit(spark.range(5)) == 1
    assert t.read(0).count() == 3 and t.read().count() == 5
    assert t.expire("9999-12-31 00:00:00", keep_last=1) == [0]
    assert [r.version for r in t.versions().collect()] == [1]
    assert not os.path.exists(t.path_of(0))
    log = {r.version: r for r in t.log().collect()}
    assert log[0].expired and log[0].rows == 3 and not log[1].expired


def test_insert_new_skips_stored_ids(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "articles")
    a = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    assert insert_new(spark, a, path, "id") == {"new": 2, "skipped": 0}
    b = spark.createDataFrame([("b", 9), ("c", 3)], "id string, v int")
    assert insert_new(spark, b, path, "id") == {"new": 1, "skipped": 1}
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_gold_of_some_days_equals_those_days_of_the_full_table(spark):
    # made-up bars: "A" has a copy and a gap before the range, "B" starts inside it, "C" ends before it
    day = 86_400_000
    rows = [("A", 1, 10.0, 5), ("A", 1, 11.0, 6), ("A", 5, 12.0, 1), ("A", 6, 9.0, 1), ("B", 5, 3.0, 1), ("C", 2, 7.0, 1), ("A", 8, 1.0, 1)]
    bars = spark.createDataFrame([(s, "1D", (20_000 + d) * day, c, c, c, c, v, "feed_a") for s, d, c, v in rows],
                                 "symbol string, resolution string, time long, open double, high double, low double, "
                                 "close double, volume long, source string").selectExpr("*", "timestamp'2025-01-01' ingest_ts")
    sec = read_table(spark, data_dir("sf0.001"), "securities")
    first, last = (date(1970, 1, 1) + timedelta(days=20_000 + d) for d in (5, 6))
    want = market.gold_daily_summary(bars, sec).where(F.col("trade_date").between(first, last))
    got = sorted(market.gold_between(bars, sec, first, last).collect())
    assert got == sorted(want.collect())
    assert [(r.symbol, r.close, r.prev_close) for r in got] == [("A", 12.0, 11.0), ("A", 9.0, 12.0), ("B", 3.0, None)]


def test_gold_refresh_touches_only_recent_partitions(spark):
    base = data_dir("sf0.01")
    bars, sec = read_table(spark, base, "bars"), read_table(spark, base, "securities")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "gold")
    full = tables.write_gold(market.gold_daily_summary(bars, sec), path)
    before = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("trade_date=")}
    n = tables.refresh_gold(bars, sec, path, "2024-12-31", 5)
    assert 0 < n < full
    assert spark.read.parquet(path).count() == full
    changed = [d for d in before if os.path.getmtime(os.path.join(path, d)) != before[d]]
    assert len(changed) <= 5


def test_minute_rebuild_reports_counts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    bars = read_table(spark, data_dir("sf0.01"), "bars")
    rep = tables.rebuild_minute_tables(spark, bars, root)
    assert rep["kept"] + rep["removed"] == rep["rows_before"] and rep["written"]
    assert spark.read.parquet(os.path.join(root, "candles")).select("timeframe").distinct().count() == 5
    again = tables.rebuild_minute_tables(spark, spark.read.parquet(os.path.join(root, "bars_1m"))
                                         .withColumn("resolution", F.lit("1")).withColumn("source", F.lit("feed_a")),
                                         tempfile.mkdtemp(prefix="run-"))
    assert again["removed"] == 0


def test_gold_refresh_job_returns_only_the_days_it_replaced(spark):
    base, path = data_dir("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="run-"), "gold")
    full = tables.write_gold(market.gold_daily_summary(read_table(spark, base, "bars"), read_table(spark, base, "securities")), path)
    alone = tables.gold_incremental_refresh_job(spark, base)
    assert sorted(tables.gold_incremental_refresh_job(spark, base, path).collect()) == sorted(alone.collect())
    assert 0 < alone.count() < full == spark.read.parquet(path).count()


def test_staged_version_is_invisible_until_published(spark):
    t = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "t"))
    v, rows = t.stage(spark.range(4))
    assert (v, rows) == (0, 4)
    assert t.versions().count() == 0
    t.publish(v, rows)
    assert t.read().count() == 4 and t.latest_version() == 0


def test_silver_build_publishes_every_table_with_clean_keys(spark):
    root = tempfile.mkdtemp(prefix="run-")
    raw = read_table(spark, data_dir("odd"), "retail_messages")
    report = {r.table_name: r for r in star.build_silver(spark, raw, root).collect()}
    assert set(report) == set(star.SILVER)
    assert all(r.ok for r in report.values())
    for name in star.SILVER:
        assert VersionedTable(spark, os.path.join(root, name)).read().count() == report[name].row_count


def test_compaction_keeps_one_row_per_key_in_few_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    base = data_dir("odd")
    pairs = []
    for name in ("bars", "quotes"):
        src = os.path.join(root, f"{name}_small")
        # the same rows landed twice, in many small files
        df = read_table(spark, base, name)
        df.unionByName(df).repartition(16).write.parquet(src)
        pairs.append((name, src, os.path.join(root, f"{name}_compact")))
    reports = {r["table"]: r for r in tables.compact_tables(spark, pairs)}
    for name, src, dst in pairs:
        key = list(tables.COMPACTION_KEYS[name][0])
        out = spark.read.parquet(dst)
        assert reports[name]["rows_before"] == spark.read.parquet(src).count()
        assert reports[name]["rows_after"] == out.count()
        assert out.count() == out.select(*key).distinct().count()
        assert out.count() == spark.read.parquet(src).select(*key).distinct().count()


def test_bars_are_appended_once_and_without_reading_history(spark, tmp_path):
    bars = read_table(spark, data_dir("sf0.001"), "bars")
    log = tables.BarLog(spark, str(tmp_path))
    first = tables.append_new_bars(bars, log, "2024-12-30 12:00:00")
    assert first.count() > 0
    again = tables.append_new_bars(bars, tables.BarLog(spark, str(tmp_path)), "2024-12-30 12:00:00")
    assert again.count() == 0 and log.read().count() == first.count()
    newer = bars.limit(1).withColumns({"time": F.lit(1_800_000_000_000), "ingest_ts": F.to_timestamp(F.lit("2025-02-01"))})
    no_history = newer.unionByName(newer)  # the stored marks are enough
    assert tables.append_new_bars(no_history, log).count() == 1
    assert log.read().count() == first.count() + 1


def test_a_symbol_with_most_rows_spans_many_sorted_files(spark, tmp_path):
    rows = spark.range(80_000).select(F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("S"), F.col("id") % 50)).alias("symbol"),
                                      F.hash("id").alias("time"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered(rows, "symbol", ["time"]).write.parquet(f"{tmp_path}/bars")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = spark.read.parquet(f"{tmp_path}/bars").where("symbol = 'HOT'").groupBy(F.input_file_name().alias("file")).agg(F.min("time"), F.max("time"))
    spans = sorted((r[1], r[2]) for r in hot.collect())
    assert len(spans) >= 4 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_market_totals_have_one_row_without_data(spark):
    gold = spark.createDataFrame([], "symbol string, trade_date date, change_pct double, volume long")
    (breadth,) = market.market_breadth(gold, "2024-12-30").collect()
    assert tuple(breadth) == (date(2024, 12, 30), 0, 0, 0, 0)
    (summary,) = market.market_summary(gold, "2024-12-30").collect()
    assert tuple(summary) == (date(2024, 12, 30), 0.0, 0, 0, 0, 0)
