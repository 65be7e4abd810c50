"""Market analytics: clean bars, candles, the gold daily summary and serving queries.

Raw inputs are ``bars`` (backfilled candles from two feeds), ``trades``,
``quotes`` and ``securities`` (security definition snapshots). Cleaning rules
shared by many jobs live here once: symbols are trimmed and upper-cased,
epoch seconds are turned into milliseconds, the secondary feed's prices are
scaled down, redelivered trades are dropped.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (clean_symbol, epoch_ms, floor_ms, is_valid_symbol, local_date,
                                 ms_to_ts, nulls_low, symbol_class, utc_date_ms)
from ..operators import book
from ..operators.candles import TIMEFRAMES, resample_all, trades_to_candles
from ..operators.latest import earliest_by, latest_by
from ..operators.sequence import hour_chunk, previous_values
from ..session import materialize
from ..sources.tables import Catalog, table_file_stats

PRIMARY_FEED = "feed_a"
SECONDARY_FEED = "feed_b"
# The secondary feed quotes prices 1000 times larger.
SECONDARY_PRICE_SCALE = 1000.0
BAR_COLUMNS = ["symbol", "resolution", "time", "open", "high", "low", "close", "volume", "source", "ingest_ts"]
GOLD_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "prev_close", "change",
                "change_pct", "ref_price", "ceiling_price", "floor_price", "sector"]
DEFAULT_BAND = 0.07
MAX_PAGE = 10_000


def ts_ms(text: str) -> int:
    """'YYYY-MM-DD HH:MM:SS' (UTC) to epoch milliseconds."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


# --------------------------------------------------------------------------- bars

def normalize_bars(bars: DataFrame) -> DataFrame:
    """Symbol cleaned, time in ms, secondary-feed prices scaled; bad symbol or time dropped."""
    scale = F.when(F.col("source") == SECONDARY_FEED, F.lit(SECONDARY_PRICE_SCALE)).otherwise(F.lit(1.0))
    b = bars.select(
        clean_symbol("symbol").alias("symbol"), "resolution",
        epoch_ms("time").alias("time"),
        *[(F.col(c) / scale).alias(c) for c in ["open", "high", "low", "close"]],
        "volume", "source", "ingest_ts")
    return b.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")
                    & F.col("time").isNotNull() & (F.col("time") > 0))


def prefer_primary(b: DataFrame) -> DataFrame:
    """Per (symbol, resolution): primary-feed rows if any exist, else secondary-feed rows."""
    primary = b.filter(F.col("source") == PRIMARY_FEED)
    has_primary = primary.select("symbol", "resolution").distinct()
    backup = b.filter(F.col("source") != PRIMARY_FEED).join(has_primary, ["symbol", "resolution"], "left_anti")
    return primary.unionByName(backup)


def dedup_bars(b: DataFrame, key=("symbol", "resolution", "time")) -> DataFrame:
    """One row per key: latest ingest_ts, then larger volume (null lowest), then larger close."""
    payload = [c for c in b.columns if c not in key]
    return latest_by(b, list(key), ["ingest_ts", nulls_low("volume"), "close"], payload=payload)


def clean_bars(bars: DataFrame) -> DataFrame:
    """One clean bar per (symbol, resolution, time)."""
    return dedup_bars(prefer_primary(normalize_bars(bars))).select(*BAR_COLUMNS)


def minute_bars(bars: DataFrame) -> DataFrame:
    return clean_bars(bars).filter(F.col("resolution") == "1")


def daily_bar_gaps(bars: DataFrame) -> DataFrame:
    """Unbroken runs of trading days on which a symbol has no daily bar, after its first one.

    Trading days are those on which any symbol has a bar. Each knows the trading
    days around it, so a symbol's gaps show between one bar and the next. The
    window over all days is bounded by the calendar.
    """
    daily = clean_bars(bars.filter(F.col("resolution") == "1D"))
    daily = materialize(daily.select("symbol", utc_date_ms("time").alias("day")).distinct())
    order = Window.orderBy("day")
    days = daily.select("day").distinct().select(
        "day", F.row_number().over(order).alias("n"), F.lag("day").over(order).alias("before"),
        F.lead("day").over(order).alias("after"), F.max("day").over(Window.partitionBy()).alias("last_day"),
        F.count("day").over(Window.partitionBy()).alias("days"))
    own = Window.partitionBy("symbol").orderBy("day")
    held = daily.join(days, "day").withColumns({"next_n": F.lead("n").over(own), "gap_end": F.lead("before").over(own)})
    missing = F.coalesce("next_n", F.col("days") + 1) - F.col("n") - 1
    return held.filter(missing > 0).select(
        "symbol", F.col("after").alias("gap_from"), F.coalesce("gap_end", "last_day").alias("gap_to"),
        missing.cast("bigint").alias("missing_days"), F.col("day").alias("last_bar_date"),
        F.col("next_n").isNull().alias("still_open"))


def candles_resample(bars: DataFrame) -> DataFrame:
    """5m, 15m, 30m, 1h and 4h candles from clean one-minute bars."""
    m = minute_bars(bars).select("symbol", "time", "open", "high", "low", "close", "volume")
    return resample_all(m, TIMEFRAMES).select("symbol", "timeframe", "time", "open", "high", "low",
                                             "close", "volume", "bars")


def minute_bar_dedup(bars: DataFrame) -> DataFrame:
    """Primary-feed one-minute bars, one per (symbol, time): highest volume, then latest ingest."""
    b = bars.filter((F.col("resolution") == "1") & (F.col("source") == PRIMARY_FEED)).select(
        clean_symbol("symbol").alias("symbol"), epoch_ms("time").alias("time"),
        "open", "high", "low", "close", "volume", "ingest_ts")
    b = b.filter(F.col("time").isNotNull() & (F.col("time") > 0))
    return latest_by(b, ["symbol", "time"], [nulls_low("volume"), "ingest_ts", "close"],
                     payload=["open", "high", "low", "close", "volume", "ingest_ts"])


def compact_bars(bars: DataFrame, key=("symbol", "resolution", "source", "time")) -> DataFrame:
    """One row per stored key, values unchanged: latest ingest, larger volume, larger close."""
    payload = [c for c in bars.columns if c not in key]
    out = latest_by(bars, list(key), ["ingest_ts", nulls_low("volume"), "close"], payload=payload)
    return out.select("symbol", "time", "open", "high", "low", "close", "volume", "resolution",
                      "source", "ingest_ts")


def compaction_reconcile(bars: DataFrame, key=("symbol", "resolution", "source", "time")) -> DataFrame:
    """Audit of the bar compaction per stored table (resolution and feed): rows read,
    rows kept (one per compaction key) and rows removed as copies.

    Counted in two aggregation steps, both combined map-side: rows per key, then
    keys and rows per table, so no key's rows are ever gathered in one place.
    """
    per_key = bars.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    out = per_key.groupBy("resolution", "source").agg(
        F.sum("__n").cast("bigint").alias("rows_in"), F.count(F.lit(1)).alias("rows_kept"))
    return out.select("resolution", "source", "rows_in", "rows_kept",
                      (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"))


# --------------------------------------------------------------------------- trades

def clean_trades(trades: DataFrame) -> DataFrame:
    """One trade per trade_id (first delivery), symbol cleaned, time in ms, positive price."""
    # among copies delivered at the same instant, one carrying a price wins over one without
    first = earliest_by(trades.filter(F.col("trade_id").isNotNull()), ["trade_id"],
                        ["ingest_ts", F.col("price").isNull()],
                        payload=["symbol", "trade_time", "price", "quantity", "side", "ingest_ts"])
    return (first.select("trade_id", clean_symbol("symbol").alias("symbol"),
                         epoch_ms("trade_time").alias("trade_time"), "price", "quantity", "side",
                         "ingest_ts")
            .filter(F.col("price").isNotNull() & (F.col("price") > 0)))


def stale_trade_report(trades: DataFrame, stale_seconds: int = 300) -> DataFrame:
    """Per symbol and hour of trade time: cleaned trades, how many first arrived more than
    ``stale_seconds`` away from their trade time (what the live stream's replay guard
    drops), and the largest gap in ms. A grouped aggregate, combined map-side."""
    t = clean_trades(trades)
    age = F.abs(F.unix_millis("ingest_ts") - F.col("trade_time"))
    return (t.groupBy("symbol", (F.col("trade_time") - F.pmod("trade_time", F.lit(3_600_000))).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(age > F.lit(stale_seconds * 1000)).alias("stale_trades"),
                 F.max(age).alias("max_gap_ms")))


def minute_candles_from_trades(trades: DataFrame) -> DataFrame:
    return trades_to_candles(clean_trades(trades), 1).select(
        "symbol", "time", "open", "high", "low", "close", "volume", "trades")


def latest_trade(trades_clean: DataFrame) -> DataFrame:
    """Per symbol the trade with the highest (trade_time, trade_id)."""
    return latest_by(trades_clean, ["symbol"], ["trade_time", "trade_id"],
                     payload=["trade_id", "trade_time", "price", "quantity", "side"])


# --------------------------------------------------------------------------- securities

def latest_security(securities: DataFrame, before=None) -> DataFrame:
    """Per cleaned symbol, the definition row with the latest sent_at (optionally at or before an instant)."""
    s = securities.withColumn("symbol", clean_symbol("symbol")).filter(
        F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    if before is not None:
        s = s.filter(F.col("sent_at") <= F.to_timestamp(F.lit(before)))
    payload = [c for c in s.columns if c != "symbol"]
    return latest_by(s, ["symbol"], ["sent_at"], payload=payload)


def sector_map(securities: DataFrame) -> DataFrame:
    return latest_security(securities).select("symbol", "sector")


# --------------------------------------------------------------------------- gold

def daily_bars(bars: DataFrame) -> DataFrame:
    """Clean daily bars, one per (symbol, UTC trade date)."""
    d = clean_bars(bars).filter(F.col("resolution") == "1D").withColumn("trade_date", utc_date_ms("time"))
    return latest_by(d, ["symbol", "trade_date"], ["ingest_ts", nulls_low("volume"), "close"],
                     payload=["open", "high", "low", "close", "volume"])


def band_factors(band: float) -> tuple[float, float]:
    """1 + band and 1 - band computed in decimal, so 0.07 gives exactly 1.07 and 0.93."""
    b = Decimal(str(band))
    return float(Decimal(1) + b), float(Decimal(1) - b)


def gold_from_daily(daily: DataFrame, sectors: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    # One row per symbol and day: a symbol's window holds one row per trading day, bounded by the calendar.
    w = Window.partitionBy("symbol").orderBy("trade_date")
    g = daily.withColumn("prev_close", F.lag("close").over(w))
    prev = F.col("prev_close")
    change = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.col("close") - prev)
    g = g.withColumn("change", change)
    g = g.withColumn("change_pct", F.when(prev > 0, F.round(F.col("change") / prev * 100, 2)).otherwise(F.lit(0.0)))
    g = g.withColumn("ref_price", F.coalesce(prev, F.col("close")))
    up, down = band_factors(band)
    g = (g.withColumn("ceiling_price", F.round(F.col("ref_price") * F.lit(up), 2))
         .withColumn("floor_price", F.round(F.col("ref_price") * F.lit(down), 2)))
    g = g.join(sectors, "symbol", "left").withColumn("sector", F.coalesce("sector", F.lit("other")))
    return g.select(*GOLD_COLUMNS)


def gold_daily_summary(bars: DataFrame, securities: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Gold daily summary per symbol and trading day."""
    return gold_from_daily(daily_bars(bars), sector_map(securities), band)


def dated_bars(bars: DataFrame) -> DataFrame:
    """Normalised daily bars of the preferred feed with their UTC trade date, copies included."""
    b = prefer_primary(normalize_bars(bars.filter(F.col("resolution") == "1D")))
    return b.withColumn("trade_date", utc_date_ms("time"))


def latest_trade_day(bars: DataFrame):
    """The latest day with a daily bar, None without any."""
    return dated_bars(bars).agg(F.max("trade_date")).first()[0]


def gold_between(bars: DataFrame, securities: DataFrame, first, last, band: float = DEFAULT_BAND) -> DataFrame:
    """Gold rows of the days from ``first`` to ``last``.

    Of all earlier bars only each symbol's latest is needed, for the previous
    close. They share one slot of the aggregate, so one row per symbol is left
    of them before the shuffle.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    slot = F.when(F.col("trade_date") >= first, F.col("trade_date"))
    d = dated_bars(bars).filter(F.col("trade_date") <= last).withColumn("slot", slot)
    d = latest_by(d, ["symbol", "slot"], ["trade_date", "ingest_ts", nulls_low("volume"), "close"],
                  payload=["trade_date", "open", "high", "low", "close", "volume"])
    return gold_from_daily(d, sector_map(securities), band).filter(F.col("trade_date") >= first)


def window_days(as_of: str = "2024-12-31", days: int = 5) -> tuple[date, date]:
    """First and last of the ``days`` days up to ``as_of``."""
    end = datetime.fromisoformat(as_of).date()
    return end - timedelta(days=days - 1), end


def gold_window(bars: DataFrame, securities: DataFrame, as_of: str = "2024-12-31", days: int = 5) -> DataFrame:
    """Gold rows of the ``days`` days up to ``as_of``."""
    return gold_between(bars, securities, *window_days(as_of, days))


def on_date(gold: DataFrame, date: str | None = None) -> DataFrame:
    """Rows of one trade date; default the latest date present (a one-row aggregate joined back)."""
    if date is not None:
        return gold.filter(F.col("trade_date") == F.to_date(F.lit(date)))
    latest = gold.agg(F.max("trade_date").alias("trade_date"))
    return gold.join(F.broadcast(latest), "trade_date").select(*gold.columns)


def daily_summary_lookup(gold: DataFrame, date: str | None = None, symbol: str | None = None) -> DataFrame:
    g = on_date(gold, date)
    if symbol is not None:
        s = symbol.strip().upper()
        g = g.filter((F.col("symbol") == F.lit(s)) & is_valid_symbol(F.lit(s)))
    return g.select(*GOLD_COLUMNS).orderBy("symbol")


def top_movers(gold: DataFrame, date: str | None = None, n: int = 10) -> DataFrame:
    n = max(1, min(50, int(n)))
    c = on_date(gold, date).filter((F.col("volume") > 0) & F.col("change_pct").isNotNull())
    cols = ["symbol", "trade_date", "close", "change", "change_pct", "volume", "sector"]
    gain = c.orderBy(F.col("change_pct").desc(), "symbol").limit(n)
    lose = c.orderBy(F.col("change_pct").asc(), "symbol").limit(n)
    wg = Window.orderBy(F.col("change_pct").desc(), "symbol")
    wl = Window.orderBy(F.col("change_pct").asc(), "symbol")
    return (gain.select(F.lit("gainer").alias("side"), F.row_number().over(wg).cast("int").alias("rank"), *cols)
            .unionByName(lose.select(F.lit("loser").alias("side"),
                                     F.row_number().over(wl).cast("int").alias("rank"), *cols)))


def sector_summary(gold: DataFrame, date: str | None = None) -> DataFrame:
    g = on_date(gold, date).filter(F.col("sector").isNotNull() & (F.col("volume") > 0))
    p = F.col("change_pct")
    return g.groupBy("sector").agg(
        F.count(F.lit(1)).alias("stock_count"),
        F.round(F.avg(p), 2).alias("avg_change_pct"),
        F.sum("volume").alias("total_volume"),
        F.count_if(p > 0).alias("gainers"), F.count_if(p < 0).alias("losers"),
        F.count_if(p == 0).alias("unchanged"))


def _day(date: str | None) -> Column:
    """Aggregate: the day of the rows, or the day asked for if it has none."""
    return F.coalesce(F.max("trade_date"), F.to_date(F.lit(date))).alias("trade_date")


def market_breadth(gold: DataFrame, date: str | None = None, eps: float = 0.01) -> DataFrame:
    """One row, also for a day without data."""
    p = F.col("change_pct")
    out = on_date(gold, date).agg(
        _day(date), F.count_if(p > eps).alias("advancers"), F.count_if(p < -eps).alias("decliners"),
        F.count_if((p <= eps) & (p >= -eps)).alias("unchanged"))
    return out.withColumn("total", F.col("advancers") + F.col("decliners") + F.col("unchanged"))


def market_summary(gold: DataFrame, date: str | None = None) -> DataFrame:
    """One row, also for a day without data."""
    p, volume = F.col("change_pct"), F.when(F.col("change_pct").isNotNull(), F.col("volume"))
    out = on_date(gold, date).agg(
        _day(date), F.sum(p * volume).alias("__pv"), F.coalesce(F.sum(volume), F.lit(0)).alias("total_volume"),
        F.count_if((p > 0.1) & volume.isNotNull()).alias("up"), F.count_if((p < -0.1) & volume.isNotNull()).alias("down"),
        F.count_if((p <= 0.1) & (p >= -0.1) & volume.isNotNull()).alias("flat"))
    wc = F.when(F.col("total_volume") == 0, F.lit(0.0)).otherwise(F.col("__pv") / F.col("total_volume"))
    return out.select("trade_date", wc.alias("weighted_change_pct"), "total_volume", "up", "down", "flat")


def losers_by_abs_move(gold: DataFrame, date: str | None = None, n: int = 10) -> DataFrame:
    c = on_date(gold, date).filter(F.col("change_pct").isNotNull())
    worst = c.orderBy(F.col("change_pct").asc(), "symbol").limit(n)
    w = Window.orderBy(F.abs("change_pct").desc(), "symbol")
    return worst.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "change_pct", "close", "volume")


# --------------------------------------------------------------------------- history and live candles

def candle_history_page(bars: DataFrame, symbol: str, timeframe: str = "1m", limit: int = 500,
                        end: int | None = None) -> DataFrame:
    """One page of a symbol's candles: the ``limit`` newest before ``end``, ascending."""
    limit = max(1, min(MAX_PAGE, int(limit)))
    s = (symbol or "").strip().upper()
    cols = ["time", "open", "high", "low", "close", "volume"]
    if timeframe in ("1m", "1D"):
        res = "1" if timeframe == "1m" else "1D"
        src = clean_bars(bars.filter(clean_symbol("symbol") == F.lit(s))).filter(F.col("resolution") == res)
    else:
        src = candles_resample(bars.filter(clean_symbol("symbol") == F.lit(s))).filter(
            F.col("timeframe") == F.lit(timeframe))
    src = src.filter((F.col("symbol") == F.lit(s)) & is_valid_symbol(F.lit(s)))
    if end is not None:
        src = src.filter(F.col("time") < F.lit(int(end)))
    page = src.orderBy(F.col("time").desc()).limit(limit)
    return page.select(*cols).orderBy("time")


def gap_fill(history: DataFrame, live: DataFrame) -> DataFrame:
    """History rows plus live rows whose (symbol, time) has no history row."""
    cols = ["symbol", "time", "open", "high", "low", "close", "volume"]
    h = history.select(*cols, F.lit("history").alias("origin"))
    lv = live.select(*cols).join(history.select("symbol", "time"), ["symbol", "time"], "left_anti")
    return h.unionByName(lv.withColumn("origin", F.lit("live")))


def candle_history_gap_fill(bars: DataFrame, trades: DataFrame) -> DataFrame:
    return gap_fill(minute_bars(bars), minute_candles_from_trades(trades))


def live_bar_merge(bars: DataFrame, trades: DataFrame, minutes: int = 5) -> DataFrame:
    merged = candle_history_gap_fill(bars, trades)
    return resample_all(merged, [(minutes, "asked")]).select("symbol", "time", "open", "high", "low", "close", "volume")


def finalised_bars(bars: DataFrame, now: str = "2024-12-31 05:00:00") -> DataFrame:
    closed = minute_bars(bars).filter(F.col("time") + 60_000 <= F.lit(ts_ms(now)))
    return latest_by(closed, ["symbol"], ["time"], payload=["time", "open", "high", "low", "close", "volume"])


# --------------------------------------------------------------------------- snapshots

def _market_open(now: str) -> bool:
    local = datetime.fromisoformat(now) + timedelta(hours=7)
    return local.weekday() < 5 and 9 <= local.hour < 15


def daily_snapshot(bars: DataFrame, now: str = "2024-12-31 03:00:00") -> DataFrame:
    """Per symbol: previous close, today's OHLCV, change and limits, by session state."""
    now_ms = ts_ms(now)
    today = (datetime.fromisoformat(now) + timedelta(hours=7)).date().isoformat()
    d = clean_bars(bars).filter((F.col("resolution") == "1D") & (F.col("time") <= F.lit(now_ms))
                                & (F.col("time") > F.lit(now_ms - 10 * 86_400_000)))
    # at most ten daily bars per symbol fall in the window, so this window is bounded
    w = Window.partitionBy("symbol").orderBy(F.col("time").desc())
    top = d.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    bar = F.struct("time", "open", "high", "low", "close", "volume")
    two = top.groupBy("symbol").agg(
        F.max(F.when(F.col("rn") == 1, bar)).alias("L"),
        F.max(F.when(F.col("rn") == 2, bar)).alias("P"))
    two = two.filter(F.col("P").isNotNull())
    is_today = local_date(ms_to_ts(F.col("L.time"))) == F.to_date(F.lit(today))
    opened = F.lit(_market_open(now))
    state = F.when(is_today, F.lit("today")).when(opened, F.lit("open_no_bar")).otherwise(F.lit("closed"))
    two = two.withColumn("state", state)
    nobar = F.col("state") == "open_no_bar"
    lc = F.col("L.close")
    prev = F.when(nobar, lc).otherwise(F.col("P.close"))
    s = two.select(
        "symbol", "state", prev.alias("prev_close"),
        F.when(nobar, F.lit(0.0)).otherwise(F.col("L.open")).alias("today_open"),
        F.when(nobar, lc).otherwise(F.col("L.high")).alias("today_high"),
        F.when(nobar, lc).otherwise(F.col("L.low")).alias("today_low"),
        lc.alias("today_close"),
        F.when(nobar, F.lit(0).cast("bigint")).otherwise(F.col("L.volume")).alias("today_volume"))
    return s.select("*", snapshot_change("today_close", "prev_close").alias("change_pct"),
                    F.round(F.col("prev_close") * 1.07, 2).alias("ceiling_price"),
                    F.round(F.col("prev_close") * 0.93, 2).alias("floor_price"))


def snapshot_change(close, prev) -> F.Column:
    p = F.col(prev)
    return F.when(p > 0, F.round((F.col(close) - p) / p * 100, 4)).otherwise(F.lit(0.0))


def intraday_daily_roll(bars: DataFrame, trades: DataFrame, now: str = "2024-12-31 03:00:00") -> DataFrame:
    snap = daily_snapshot(bars, now)
    today = (datetime.fromisoformat(now) + timedelta(hours=7)).date().isoformat()
    t = clean_trades(trades).filter((F.col("trade_time") <= F.lit(ts_ms(now)))
                                    & (local_date(ms_to_ts("trade_time")) == F.to_date(F.lit(today))))
    tick = latest_trade(t).select("symbol", F.col("price").alias("__px"))
    j = snap.join(tick, "symbol", "left")
    px = F.col("__px")
    has = px.isNotNull()
    low = F.col("today_low")
    out = j.select(
        "symbol", "prev_close",
        F.when(has & (F.col("today_open") == 0), px).otherwise(F.col("today_open")).alias("today_open"),
        F.when(has, F.greatest("today_high", px)).otherwise(F.col("today_high")).alias("today_high"),
        F.when(has, F.when(low == 0, px).otherwise(F.least(low, px))).otherwise(low).alias("today_low"),
        F.when(has, px).otherwise(F.col("today_close")).alias("today_close"),
        F.col("change_pct").alias("__old_pct"), has.alias("rolled"))
    return out.select("symbol", "prev_close", "today_open", "today_high", "today_low", "today_close",
                      F.when(F.col("rolled"), snapshot_change("today_close", "prev_close"))
                      .otherwise(F.col("__old_pct")).alias("change_pct"), "rolled")


def daily_board(securities: DataFrame, bars: DataFrame, now: str = "2024-12-31 03:00:00") -> DataFrame:
    snap = daily_snapshot(bars, now)
    sec = latest_security(securities, before=now).select(
        "symbol", F.col("basic_price").alias("__b"), F.col("ceiling_price").alias("__c"),
        F.col("floor_price").alias("__f"), F.lit(True).alias("__row"))
    j = snap.join(sec, "symbol", "left")
    basic = F.coalesce(F.col("__b"), F.col("prev_close"))
    # limits come from the security row whenever there is one, even when a value is missing
    has_row = F.col("__row").isNotNull()
    j = j.select("*", basic.alias("basic_price"),
                 F.when(has_row, F.col("__c")).otherwise(F.col("ceiling_price")).alias("__ceil"),
                 F.when(has_row, F.col("__f")).otherwise(F.col("floor_price")).alias("__floor"))
    return j.select("symbol", "basic_price", F.col("__ceil").alias("ceiling_price"),
                    F.col("__floor").alias("floor_price"), "today_open", "today_high", "today_low",
                    "today_close", "today_volume",
                    snapshot_change("today_close", "basic_price").alias("change_pct"),
                    F.when(F.col("__b").isNotNull(), F.lit("secdef")).otherwise(F.lit("bars")).alias("ref_origin"))


# --------------------------------------------------------------------------- live boards

def universe(securities: DataFrame) -> DataFrame:
    return (securities.select(clean_symbol("symbol").alias("symbol"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct())


def realtime_board(securities: DataFrame, trades: DataFrame, bars: DataFrame) -> DataFrame:
    u = universe(securities)
    tick = latest_trade(clean_trades(trades)).select(
        "symbol", F.col("price").alias("tp"), F.col("trade_time").alias("tt"))
    cb = clean_bars(bars)
    last_bar = latest_by(cb, ["symbol", "resolution"], ["time"], payload=["time", "close"])
    m1 = last_bar.filter(F.col("resolution") == "1").select("symbol", F.col("close").alias("mp"), F.col("time").alias("mt"))
    d1 = last_bar.filter(F.col("resolution") == "1D").select("symbol", F.col("close").alias("dp"), F.col("time").alias("dt"))
    j = u.join(tick, "symbol", "left").join(m1, "symbol", "left").join(d1, "symbol", "left")
    origin = (F.when(F.col("tp").isNotNull(), F.lit("tick")).when(F.col("mp").isNotNull(), F.lit("bar_1m"))
              .when(F.col("dp").isNotNull(), F.lit("bar_1d")))
    return j.select("symbol", F.coalesce("tp", "mp", "dp").alias("price"),
                    ms_to_ts(F.when(F.col("tp").isNotNull(), F.col("tt"))
                             .when(F.col("mp").isNotNull(), F.col("mt")).otherwise(F.col("dt"))).alias("price_time"),
                    origin.alias("origin"))


def quote_latest(quotes: DataFrame) -> DataFrame:
    q = quotes.withColumn("symbol", clean_symbol("symbol"))
    last = latest_by(q, ["symbol"], ["ingest_ts", nulls_low("total_bid_qty"), nulls_low("total_offer_qty")],
                     payload=["market_id", "board_id", "bid", "offer", "total_bid_qty", "total_offer_qty",
                              "source", "ingest_ts"])
    return last.select("symbol", "market_id", "board_id", book.parse_levels("bid").alias("bid"),
                       book.parse_levels("offer").alias("offer"), "total_bid_qty", "total_offer_qty",
                       "source", "ingest_ts")


def quote_book_metrics(quotes: DataFrame) -> DataFrame:
    q = quote_latest(quotes)
    bb, ba = book.best_bid("bid"), book.best_ask("offer")
    total = book.total_qty("bid") + book.total_qty("offer")
    widest = F.greatest(book.max_level_qty("bid"), book.max_level_qty("offer"))
    return q.select(
        "symbol", bb.alias("best_bid"), ba.alias("best_ask"),
        (ba - bb).alias("spread"), ((ba + bb) / 2).alias("mid"),
        book.depth("bid", 3).alias("bid_depth3"), book.depth("offer", 3).alias("offer_depth3"),
        F.when(total != 0, widest / total).alias("widest_share"))


def quote_changes_only(quotes: DataFrame) -> DataFrame:
    """Quotes whose book differs from the symbol's previous quote.

    The previous quote is found per (symbol, hour) and repaired across hour
    boundaries, so a hot symbol is spread over many tasks.
    """
    q = quotes.dropDuplicates().select(
        clean_symbol("symbol").alias("symbol"), "ingest_ts",
        book.parse_levels("bid").alias("bid"), book.parse_levels("offer").alias("offer"),
        "total_bid_qty", "total_offer_qty", F.col("bid").alias("__bid_text"), F.col("offer").alias("__offer_text"))
    vals = ["bid", "offer", "total_bid_qty", "total_offer_qty"]
    order = ["ingest_ts", "total_bid_qty", "total_offer_qty", "__bid_text", "__offer_text"]
    p = previous_values(q, ["symbol"], order, vals, hour_chunk("ingest_ts"))
    same = F.lit(True)
    for v in vals:
        same = same & F.col(v).eqNullSafe(F.col(f"prev_{v}"))
    return p.filter(~F.col("has_prev") | ~same).select("symbol", "ingest_ts", *vals)


def symbol_summary(securities: DataFrame, trades: DataFrame, quotes: DataFrame, bars: DataFrame) -> DataFrame:
    u = universe(securities)
    last = latest_trade(clean_trades(trades)).select("symbol", F.col("price").alias("last_price"))
    q = quote_latest(quotes).select("symbol", book.best_bid("bid").alias("best_bid"),
                                    book.best_ask("offer").alias("best_ask"))
    sec = latest_security(securities).select("symbol", "basic_price", "ceiling_price", "floor_price")
    gold = gold_daily_summary(bars, securities)
    prev = latest_by(gold, ["symbol"], ["trade_date"], payload=["prev_close"])
    j = u.join(last, "symbol", "left").join(q, "symbol", "left").join(sec, "symbol", "left").join(prev, "symbol", "left")
    ref = F.coalesce("basic_price", "prev_close")
    j = j.withColumn("ref_price", ref)
    ok = F.col("last_price").isNotNull() & F.col("ref_price").isNotNull() & (F.col("ref_price") != 0)
    return j.select("symbol", "last_price", "best_bid", "best_ask", "basic_price", "ceiling_price", "floor_price",
                    "prev_close", "ref_price",
                    F.when(ok, F.col("last_price") - F.col("ref_price")).alias("change"),
                    F.when(ok, (F.col("last_price") - F.col("ref_price")) / F.col("ref_price") * 100).alias("change_pct"))


def price_board(securities: DataFrame, trades: DataFrame, quotes: DataFrame, date: str = "2024-12-31") -> DataFrame:
    day = F.to_date(F.lit(date))
    sec = securities.withColumn("symbol", clean_symbol("symbol")).filter(F.col("trade_date") == day)
    sec = latest_by(sec, ["symbol"], ["sent_at"], payload=["basic_price", "ceiling_price", "floor_price"])
    t = clean_trades(trades).filter(utc_date_ms("trade_time") == day)
    ohlc = t.groupBy("symbol").agg(
        F.min(F.struct("trade_time", "trade_id", "price")).getField("price").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(F.struct("trade_time", "trade_id", "price")).getField("price").alias("close"),
        F.sum("quantity").alias("volume"))
    q = quotes.withColumn("symbol", clean_symbol("symbol")).filter(F.to_date("ingest_ts") == day)
    q = quote_latest(q).select("symbol", F.slice("bid", 1, 3).alias("bid3"), F.slice("offer", 1, 3).alias("offer3"),
                               "total_bid_qty", "total_offer_qty")
    j = sec.join(ohlc, "symbol", "left").join(q, "symbol", "left")
    basic = F.col("basic_price")
    ok = F.col("close").isNotNull() & basic.isNotNull() & (basic != 0)
    return j.select("symbol", "basic_price", "ceiling_price", "floor_price", "open", "high", "low", "close",
                    F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"),
                    F.when(ok, F.col("close") - basic).alias("change"),
                    F.when(ok, (F.col("close") - basic) / basic * 100).alias("change_pct"),
                    "bid3", "offer3", "total_bid_qty", "total_offer_qty")


def sector_live(securities: DataFrame, trades: DataFrame, bars: DataFrame) -> DataFrame:
    sec = latest_security(securities).filter(F.col("sector").isNotNull()).select("symbol", "sector", "basic_price")
    gold = gold_daily_summary(bars, securities)
    g = latest_by(gold, ["symbol"], ["trade_date"], payload=["prev_close", "close", "change_pct", "volume"])
    g = g.select("symbol", F.col("prev_close").alias("g_prev"), F.col("close").alias("g_close"),
                 F.col("change_pct").alias("g_pct"), F.col("volume").alias("g_vol"), F.lit(True).alias("g_has"))
    tick = latest_trade(clean_trades(trades)).select("symbol", F.col("price").alias("tp"))
    j = sec.join(g, "symbol", "left").join(tick, "symbol", "left")
    ref = F.coalesce("basic_price", "g_prev")
    live = F.coalesce("tp", "g_close")
    active = (live > 0) & (ref > 0)
    pct = F.when(active, (live - ref) / ref * 100).when(F.col("g_has"), F.col("g_pct"))
    j = j.select("sector", pct.alias("pct"), F.coalesce("g_vol", F.lit(0).cast("bigint")).alias("vol"))
    counted = j.filter(F.col("pct").isNotNull())
    out = counted.groupBy("sector").agg(F.count(F.lit(1)).alias("active_count"),
                                         F.avg("pct").alias("avg_change_pct"),
                                         F.sum("vol").alias("total_volume"))
    return out.select("sector", "active_count", "avg_change_pct", "total_volume",
                      F.when(F.col("avg_change_pct") >= 0, F.lit("gain")).otherwise(F.lit("loss")).alias("side"),
                      F.greatest(F.abs("avg_change_pct"), F.lit(0.05)).alias("weight"))


def symbol_list(securities: DataFrame) -> DataFrame:
    s = latest_security(securities)
    baskets = F.sort_array(F.coalesce(F.from_json("baskets", "array<string>"), F.array().cast("array<string>")))
    return s.select("symbol", symbol_class("symbol").alias("type"), "market_id", "sector", baskets.alias("baskets"))


def universe_filter(securities: DataFrame, basket: str | None = "IDX30", market: str | None = None,
                    text: str | None = None) -> DataFrame:
    s = symbol_list(securities)
    if basket is not None:
        s = s.filter(F.array_contains("baskets", F.lit(basket)))
    if market is not None:
        s = s.filter(F.col("market_id") == F.lit(market))
    if text is not None:
        s = s.filter(F.col("symbol").contains(F.lit(text.strip().upper())))
    return s.select("symbol", "market_id", "sector").orderBy("symbol")


def intraday_sparkline(bars: DataFrame, date: str = "2024-12-31") -> DataFrame:
    m = minute_bars(bars).filter(utc_date_ms("time") == F.to_date(F.lit(date)))
    # one symbol-day of one-minute bars is bounded by the session length
    w = Window.partitionBy("symbol")
    wo = Window.partitionBy("symbol").orderBy("time")
    m = (m.withColumn("__n", F.count(F.lit(1)).over(w)).filter(F.col("__n") >= 2)
         .withColumn("__lo", F.min("close").over(w)).withColumn("__hi", F.max("close").over(w))
         .withColumn("__vmax", F.max(F.coalesce("volume", F.lit(0))).over(w)))
    rng = F.when(F.col("__hi") == F.col("__lo"), F.lit(1.0)).otherwise(F.col("__hi") - F.col("__lo"))
    vr = F.when(F.col("__vmax") == 0, F.lit(1.0)).otherwise(F.col("__vmax").cast("double"))
    return m.select("symbol", "time", (F.row_number().over(wo) - 1).cast("int").alias("seq"), "close",
                    ((F.col("close") - F.col("__lo")) / rng).alias("norm"),
                    (F.coalesce("volume", F.lit(0)) / vr).alias("vol_share"))


def sort_board(board: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """A board ordered by any column with missing values counted as 0; ties by symbol."""
    key = F.coalesce(F.col(column), F.lit(0))
    return board.orderBy(key.asc() if ascending else key.desc(), "symbol")


# --------------------------------------------------------------------------- job entry points

def daily_bar_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_bar_gaps(Catalog(spark, base_dir).bars)


def bar_table_compaction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compact_bars(Catalog(spark, base_dir).bars)


def compaction_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compaction_reconcile(Catalog(spark, base_dir).bars)


def stale_trade_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_trade_report(Catalog(spark, base_dir).trades)


def table_file_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_file_stats(spark, base_dir)


def trades_to_minute_candles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return minute_candles_from_trades(Catalog(spark, base_dir).trades)


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return gold_daily_summary(c.bars, c.securities)


def _latest_gold(spark: SparkSession, base_dir: str) -> tuple:
    """Gold rows of the latest trading day, which serving queries show by default, and that day."""
    c = Catalog(spark, base_dir)
    day = latest_trade_day(c.bars)
    return gold_between(c.bars, c.securities, day, day), day


def daily_summary_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_summary_lookup(*_latest_gold(spark, base_dir))


def top_movers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movers(*_latest_gold(spark, base_dir))


def sector_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_summary(*_latest_gold(spark, base_dir))


def market_breadth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_breadth(*_latest_gold(spark, base_dir))


def market_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_summary(*_latest_gold(spark, base_dir))


def losers_by_abs_move_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return losers_by_abs_move(*_latest_gold(spark, base_dir))


def candle_history_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default page: the hot symbol's newest 500 one-minute candles."""
    return candle_history_page(Catalog(spark, base_dir).bars, "QXV", "1m", 500)


def candle_history_gap_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return candle_history_gap_fill(c.bars, c.trades)


def live_bar_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return live_bar_merge(c.bars, c.trades)


def finalised_bars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return finalised_bars(Catalog(spark, base_dir).bars)


def daily_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_snapshot(Catalog(spark, base_dir).bars)


def intraday_daily_roll_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return intraday_daily_roll(c.bars, c.trades)


def daily_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return daily_board(c.securities, c.bars)


def realtime_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return realtime_board(c.securities, c.trades, c.bars)


def symbol_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return symbol_summary(c.securities, c.trades, c.quotes, c.bars)


def price_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return price_board(c.securities, c.trades, c.quotes)


def sector_live_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return sector_live(c.securities, c.trades, c.bars)


def quote_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_latest(Catalog(spark, base_dir).quotes)


def quote_book_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_book_metrics(Catalog(spark, base_dir).quotes)


def quote_changes_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_changes_only(Catalog(spark, base_dir).quotes)


def symbol_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return symbol_list(Catalog(spark, base_dir).securities)


def universe_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return universe_filter(Catalog(spark, base_dir).securities)


def intraday_sparkline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday_sparkline(Catalog(spark, base_dir).bars)
