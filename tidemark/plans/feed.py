"""Raw live-feed messages turned into trades, quotes and daily index records.

A message's payload is one JSON object whose ``T`` names its kind. Every field
comes under two names (``MatchPrice`` or ``match_price``), numbers may be sent
as text, and times come in several forms; all of that ends here, so later jobs
see the layout of the stored tables only.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, epoch_ms, local_date, ms_to_ts
from ..operators.latest import latest_by
from ..session import materialize, run_folder
from ..sources import wire
from ..sources.sinks import append
from ..sources.tables import QUOTES, TRADES, Catalog

_NUMBER = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"
_LEVELS = "array<struct<price:double,quantity:bigint>>"
# Room for epoch milliseconds and for the nanoseconds of epoch seconds.
_EXACT = "decimal(28,9)"

log = logging.getLogger(__name__)


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def number(value: Column) -> Column:
    """Text of a JSON number, also of one sent as text; null for anything else."""
    return F.when(_text(value).rlike(_NUMBER), _text(value))


def _whole(value: Column) -> Column:
    return number(value).try_cast(_EXACT).try_cast("bigint")


def _real(value: Column) -> Column:
    return number(value).try_cast("double")


def field(name: str, snake_first: bool = False) -> Column:
    """A field of the message ``m`` under its PascalCase or snake_case name.

    The first name counts unless it is absent, null, 0 or '' and the other is
    present.
    """
    names = [name, re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()]
    first, other = (F.try_variant_get("m", f"$.{n}", "variant") for n in (reversed(names) if snake_first else names))
    empty = first.isNull() | F.is_variant_null(first) | (_text(first) == "") | (_real(first) == 0)
    return F.when(F.coalesce(empty, F.lit(False)) & other.isNotNull(), other).otherwise(first)


def time_ms(value: Column) -> Column:
    """Epoch milliseconds of a number (seconds below 10^12) or an object of seconds and nanos."""
    def part(name: str) -> Column:
        sent = [number(F.try_variant_get(value, f"$.{n}", "variant")) for n in (name, name.capitalize())]
        return F.coalesce(*sent, F.lit("0")).try_cast(_EXACT)

    is_object = F.schema_of_variant(value).startswith("OBJECT")
    moment = F.when(is_object, part("seconds") * 1000 + part("nanos") / 1_000_000).otherwise(
        epoch_ms(number(value).try_cast(_EXACT)))
    return F.round(moment).try_cast("bigint")


def messages(feed: DataFrame, *kinds: str) -> DataFrame:
    """Messages of the given kinds, one per message id, with the parsed payload as ``m``."""
    parsed = feed.select("message_id", "received_at", wire.json_object(F.col("payload")).alias("m"))
    kind = F.try_variant_get("m", "$.T", "variant")
    return (parsed.filter((F.schema_of_variant(kind) == "STRING") & _text(kind).isin(*kinds))
            .dropDuplicates(["message_id"]))


def trades(feed: DataFrame) -> DataFrame:
    """Every trade message in the trades layout; ``sound`` is false without trade id, symbol or time."""
    side = _real(field("Side"))
    rows = messages(feed, "t", "te").select(
        "message_id", _whole(field("TradeId")).alias("trade_id"), _text(field("Symbol")).alias("symbol"),
        time_ms(field("TransactTime")).alias("trade_time"),
        F.coalesce(_real(field("MatchPrice")), F.lit(0.0)).alias("price"),
        F.coalesce(_whole(field("MatchQtty")), F.lit(0)).cast("bigint").alias("quantity"),
        F.when(side == 1, "B").when(side == 2, "S").alias("side"), F.col("received_at").alias("ingest_ts"))
    sound = (F.col("trade_id") != 0) & ~F.col("symbol").isin("", "0") & (F.col("trade_time") != 0)
    return rows.withColumn("sound", F.coalesce(sound, F.lit(False)))


def _levels(side: Column) -> Column:
    def either(level: Column, *names: str) -> Column:
        return F.coalesce(*[number(F.try_variant_get(level, f"$.{n}", "variant")) for n in names])

    levels = F.transform(F.try_variant_get(side, "$", "array<variant>"), lambda level: F.struct(
        either(level, "Price", "price").try_cast("double").alias("price"),
        either(level, "qtty", "Qtty").try_cast(_EXACT).try_cast("bigint").alias("quantity")))
    return F.coalesce(levels.cast(_LEVELS), F.array().cast(_LEVELS))


def quotes(feed: DataFrame) -> DataFrame:
    """Every order-book message with its levels as arrays; ``sound`` is false without a symbol."""
    rows = messages(feed, "q").select(
        "message_id", _text(field("Symbol")).alias("symbol"),
        _text(field("MarketId", snake_first=True)).alias("market_id"),
        _text(field("BoardId", snake_first=True)).alias("board_id"),
        _levels(field("Bid")).alias("bid"), _levels(field("Offer")).alias("offer"),
        _whole(field("TotalBidQtty", snake_first=True)).alias("total_bid_qty"),
        _whole(field("TotalOfferQtty", snake_first=True)).alias("total_offer_qty"),
        F.lit("stream").alias("source"), F.col("received_at").alias("ingest_ts"))
    return rows.withColumn("sound", F.coalesce(F.col("symbol") != "", F.lit(False)))


def expected_prices(feed: DataFrame) -> DataFrame:
    """Every expected auction price; ``sound`` is false without symbol or time."""
    rows = messages(feed, "e").select(
        "message_id", clean_symbol(_text(field("Symbol"))).alias("symbol"),
        _text(field("MarketId", snake_first=True)).alias("market_id"),
        _text(field("BoardId", snake_first=True)).alias("board_id"),
        F.coalesce(_real(field("ClosePrice", snake_first=True)), F.lit(0.0)).alias("close_price"),
        F.coalesce(_real(field("ExpectedTradePrice", snake_first=True)), F.lit(0.0)).alias("expected_price"),
        F.coalesce(_whole(field("ExpectedTradeQuantity", snake_first=True)), F.lit(0)).cast("bigint").alias("expected_quantity"),
        time_ms(field("TransactTime")).alias("ms"))
    sound = (F.col("symbol") != "") & (F.col("ms") != 0)
    return rows.withColumns({"sound": F.coalesce(sound, F.lit(False)), "expected_at": ms_to_ts("ms")})


def latest_expected_prices(history: DataFrame) -> DataFrame:
    """Of each symbol the message of the latest time, whatever its board and its order of arrival."""
    columns = ["market_id", "board_id", "close_price", "expected_price", "expected_quantity", "expected_at"]
    return latest_by(history, ["symbol"], ["ms", "message_id"], payload=columns)


def index_daily(feed: DataFrame) -> DataFrame:
    """Open, high, low, close, change, volume and breadth of each market index and local day.

    The volume is a running total of the day, so the last message has it.
    """
    counts = {"volume": "TotalVolumeTraded", "advancers": "FluctuationUpIssueCount",
              "decliners": "FluctuationDownIssueCount", "unchanged": "FluctuationSteadinessIssueCount"}
    rows = messages(feed, "mi").select(
        "message_id", _text(field("IndexName")).alias("index_name"), time_ms(field("TransactTime")).alias("ms"),
        _real(field("ValueIndexes")).alias("value"), _real(field("PriorValueIndexes")).alias("prior_value"),
        *[_whole(field(name)).alias(c) for c, name in counts.items()])
    rows = rows.filter((F.col("index_name") != "") & (F.col("ms") != 0) & (F.col("value") > 0))
    days = rows.groupBy("index_name", local_date(ms_to_ts("ms")).alias("trade_date")).agg(
        F.min(F.struct("ms", "message_id", "value"))["value"].alias("open"),
        F.max("value").alias("high"), F.min("value").alias("low"),
        F.max(F.struct("ms", "message_id", "value", "prior_value", *counts)).alias("last"))
    change = F.when(F.col("last.prior_value") != 0, F.col("last.value") - F.col("last.prior_value"))
    return days.select("index_name", "trade_date", "open", "high", "low", F.col("last.value").alias("close"),
                       "last.prior_value", change.alias("change"),
                       F.when(F.col("last.prior_value") != 0, change / F.col("last.prior_value") * 100).alias("change_pct"),
                       *[f"last.{c}" for c in counts])


def store(rows: DataFrame, layout: list[str], path: str) -> DataFrame:
    """Append the sound rows to the table at ``path``, log how many were rejected, and return the sound ones."""
    rows = materialize(rows)
    sound = rows.filter("sound").drop("sound")
    books = {c: F.to_json(c, {"ignoreNullFields": "false"}) for c, kind in sound.dtypes if kind == _LEVELS}
    stored = append(sound.withColumns(books).select(layout), path)
    log.info("%s: %d rows stored, %d rejected", path, stored, rows.filter("not sound").count())
    return sound


# --------------------------------------------------------------------------- job entry points

def feed_trades_normalise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store(trades(Catalog(spark, base_dir).feed_messages), TRADES.names, run_folder(spark, "feed_trades"))


def feed_quotes_normalise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store(quotes(Catalog(spark, base_dir).feed_messages), QUOTES.names, run_folder(spark, "feed_quotes"))


def expected_price_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = expected_prices(Catalog(spark, base_dir).feed_messages)
    layout = ["message_id", "symbol", "market_id", "board_id", "close_price", "expected_price", "expected_quantity", "expected_at"]
    return latest_expected_prices(store(prices, layout, run_folder(spark, "expected_prices")))


def market_index_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return index_daily(Catalog(spark, base_dir).feed_messages)
