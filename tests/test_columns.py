"""Column expressions of the serving layer, checked against hand-computed values."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.columns import flat_levels, proto_seconds, symbol_class, to_payload


def test_proto_seconds(spark):
    texts = ['{"seconds": 1735603200, "nanos": 500000000}', '{"Seconds": 10, "Nanos": 0}', '{"seconds": 7}',
             "1735603200.25", "17", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(proto_seconds("t").alias("s")).collect()]
    assert got == [1735603200.5, 10.0, 7.0, 1735603200.25, 17.0, None, None]


def test_flat_levels_skip_empty_prices(spark):
    df = spark.createDataFrame([(10.5, 300, None, None, 10.4, 100)],
                               "bidPrice01 double, bidVolume01 bigint, bidPrice02 double, bidVolume02 bigint, "
                               "bestBidPrice03 double, bestBidQtty03 bigint")
    got = df.select(flat_levels(df, "bid", depth=3).alias("l")).first().l
    assert [(x.price, x.quantity) for x in got] == [(10.5, 300), (10.4, 100)]
    assert df.select(F.size(flat_levels(df, "offer", depth=3))).first()[0] == 0


def test_to_payload_keeps_decimals_dates_and_bytes(spark):
    df = spark.createDataFrame([(Decimal("12.30"), dt.date(2024, 12, 31), bytearray(b"\x00\x01"), "VCB")],
                               "amount decimal(10,2), d date, raw binary, symbol string")
    got = json.loads(df.select(to_payload(df).alias("j")).first().j)
    assert got == {"amount": "12.30", "d": "2024-12-31", "raw": "0001", "symbol": "VCB"}


def test_symbol_class(spark):
    df = spark.createDataFrame([("VN30F2501",), ("VNINDEX",), ("VCB",)], "s string")
    assert [r.c for r in df.select(symbol_class("s").alias("c")).collect()] == ["derivative", "index", "stock"]


def test_source_list_is_sorted_and_distinct(spark):
    from tidemark.functions.columns import source_list
    df = spark.createDataFrame([(1, "users"), (1, "segments"), (1, "users"), (1, None), (2, None)], "k int, s string")
    got = {r.k: r.s for r in df.groupBy("k").agg(source_list("s").alias("s")).collect()}
    assert got == {1: "segments,users", 2: ""}


def test_sort_board_counts_missing_as_zero(spark):
    from tidemark.plans.market import sort_board
    df = spark.createDataFrame([("B", 2.0), ("A", None), ("C", -1.0), ("D", 0.0)], "symbol string, v double")
    assert [r.symbol for r in sort_board(df, "v").collect()] == ["C", "A", "D", "B"]
    assert [r.symbol for r in sort_board(df, "v", ascending=False).collect()] == ["B", "A", "D", "C"]


def test_table_file_stats_match_the_files(spark, tmp_path):
    import os
    from tidemark.sources.tables import table_file_stats
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.table_name: r for r in table_file_stats(spark, base, ["trades", "bars"]).collect()}
    for name in ("trades", "bars"):
        path = os.path.join(base, f"{name}.parquet")
        files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")] \
            if os.path.isdir(path) else [path]
        sizes = [os.path.getsize(f) for f in files]
        rows = spark.read.parquet(path).count()
        r = got[name]
        assert (r.files, r.rows, r.total_bytes, r.min_file_bytes, r.max_file_bytes) == \
            (len(sizes), rows, sum(sizes), min(sizes), max(sizes))
