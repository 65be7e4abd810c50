"""Typed scans of the raw input tables.

Each table is read with an explicit schema so a drifting file cannot change
column types under a job, and so Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import use_utc

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("market_id", T.StringType()),
    T.StructField("board_id", T.StringType()),
    T.StructField("bid", T.StringType()),
    T.StructField("offer", T.StringType()),
    T.StructField("total_bid_qty", T.LongType()),
    T.StructField("total_offer_qty", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

SECURITIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("market_id", T.StringType()),
    T.StructField("board_id", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("basic_price", T.DoubleType()),
    T.StructField("ceiling_price", T.DoubleType()),
    T.StructField("floor_price", T.DoubleType()),
    T.StructField("security_status", T.StringType()),
    T.StructField("baskets", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

RETAIL_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

CRAWLED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("list_url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SERVICE_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("container", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

MESSAGE_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("required", T.BooleanType()),
])

SCHEMAS = {
    "trades": TRADES,
    "bars": BARS,
    "quotes": QUOTES,
    "securities": SECURITIES,
    "retail_messages": RETAIL_MESSAGES,
    "crawled_pages": CRAWLED_PAGES,
    "service_logs": SERVICE_LOGS,
    "metric_samples": METRIC_SAMPLES,
    "feed_messages": FEED_MESSAGES,
    "message_schemas": MESSAGE_SCHEMAS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Catalog:
    """Lazy accessor for the raw tables under one folder.

    ``Catalog(spark, base).bars`` is the typed scan of ``bars``; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def file_stats(df: DataFrame, name: str) -> DataFrame:
    """One row describing the files behind a file-based scan ``df``: file count, rows,
    total bytes and the smallest, average, median and largest file size.

    Reads only the hidden per-file metadata column, so no data column is decoded;
    rows are counted per file map-side before the single small shuffle.
    """
    per_file = df.select(F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_size").alias("size")).groupBy("path", "size").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("size").alias("total_bytes"),
        F.min("size").alias("min_file_bytes"), F.avg("size").alias("avg_file_bytes"),
        F.percentile_approx("size", 0.5).alias("median_file_bytes"), F.max("size").alias("max_file_bytes"),
    ).select(F.lit(name).alias("table_name"), "*")


def table_file_stats(spark: SparkSession, base_dir: str, names=None) -> DataFrame:
    """File statistics of each raw table (all by default): the input to compaction decisions."""
    out = None
    for n in (names or sorted(SCHEMAS)):
        r = file_stats(read_table(spark, base_dir, n), n)
        out = r if out is None else out.unionByName(r)
    return out
