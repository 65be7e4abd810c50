"""Technical indicators over per-symbol daily bar series.

Input series: ``symbol, trade_date, open, high, low, close, volume`` (one row
per symbol and trading day). Bar ``i`` counts from 0 in trade_date order.

Moving-window indicators are native Spark windows
(``Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(p-1), 0)``)
and stay inside whole-stage code generation. Indicators defined by a
recurrence over all earlier bars (exponential and Wilder smoothing, the
stop-and-reverse state machine) run as ``groupBy("symbol").applyInPandas``:
a symbol's daily series holds at most one row per calendar day, so each
group is bounded by the history length, not by the data volume.

Values are rounded half away from zero on their decimal representation.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def series(gold: DataFrame) -> DataFrame:
    return gold.select(*SERIES_COLUMNS)


def _w():
    return Window.partitionBy("symbol").orderBy("trade_date")


def _frame(p: int):
    return _w().rowsBetween(-(p - 1), 0)


def _bar():
    return F.row_number().over(_w()) - 1


def _r(c: Column, d: int) -> Column:
    return F.round(c, d)


# --------------------------------------------------------------------------- windowed

def sma(s: DataFrame, p: int = 20) -> DataFrame:
    v = s.select("symbol", "trade_date", _bar().alias("i"), F.avg("close").over(_frame(p)).alias("v"))
    return v.filter(F.col("i") >= p - 1).select("symbol", "trade_date", _r(F.col("v"), 4).alias("value"))


def wma(s: DataFrame, p: int = 20) -> DataFrame:
    num = None
    for k in range(p):
        term = F.lag("close", k).over(_w()) * F.lit(p - k) if k else F.col("close") * F.lit(p)
        num = term if num is None else num + term
    v = s.select("symbol", "trade_date", _bar().alias("i"), (num / F.lit(p * (p + 1) / 2)).alias("v"))
    return v.filter(F.col("i") >= p - 1).select("symbol", "trade_date", _r(F.col("v"), 4).alias("value"))


def bollinger(s: DataFrame, p: int = 20, mult: float = 2.0) -> DataFrame:
    f = _frame(p)
    v = s.select("symbol", "trade_date", _bar().alias("i"), F.avg("close").over(f).alias("m"),
                 F.stddev_pop("close").over(f).alias("sd"))
    v = v.filter(F.col("i") >= p - 1)
    return v.select("symbol", "trade_date", _r(F.col("m") + F.lit(mult) * F.col("sd"), 4).alias("upper"),
                    _r(F.col("m"), 4).alias("middle"), _r(F.col("m") - F.lit(mult) * F.col("sd"), 4).alias("lower"))


def envelope(s: DataFrame, p: int = 20, pct: float = 2.5) -> DataFrame:
    m = sma(s, p)
    # the middle has 4 decimals and the factors are exact decimals, so the bands are
    # rounded from the exact product (a double product can land either side of a half)
    up = F.lit(Decimal(1) + Decimal(str(pct)) / 100)
    dn = F.lit(Decimal(1) - Decimal(str(pct)) / 100)
    mid = F.col("value").cast("decimal(20,4)")
    return m.select("symbol", "trade_date", F.round(mid * up, 4).cast("double").alias("upper"),
                    F.col("value").alias("middle"), F.round(mid * dn, 4).cast("double").alias("lower"))


def _mid(n: int) -> Column:
    f = _frame(n)
    return (F.max("high").over(f) + F.min("low").over(f)) / 2


def ichimoku(s: DataFrame, conversion: int = 9, base: int = 26, span_b: int = 52, lag: int = 26) -> DataFrame:
    i = F.col("i")
    v = s.select("symbol", "trade_date", _bar().alias("i"), _mid(conversion).alias("m9"),
                 _mid(base).alias("m26"), _mid(span_b).alias("m52"),
                 F.lead("close", lag).over(_w()).alias("ck"))
    out = v.select(
        "symbol", "trade_date",
        F.when(i >= conversion - 1, _r(F.col("m9"), 4)).alias("tenkan"),
        F.when(i >= base - 1, _r(F.col("m26"), 4)).alias("kijun"),
        F.when(i >= base - 1, _r((F.col("m9") + F.col("m26")) / 2, 4)).alias("senkou_a"),
        F.when(i >= span_b - 1, _r(F.col("m52"), 4)).alias("senkou_b"),
        _r(F.col("ck"), 4).alias("chikou"))
    lines = ["tenkan", "kijun", "senkou_a", "senkou_b", "chikou"]
    any_line = F.lit(False)
    for c in lines:
        any_line = any_line | F.col(c).isNotNull()
    return out.filter(any_line)


def stochastic(s: DataFrame, k_period: int = 14, d_period: int = 3) -> DataFrame:
    f = _frame(k_period)
    v = s.select("symbol", "trade_date", _bar().alias("i"), "close",
                 F.max("high").over(f).alias("hh"), F.min("low").over(f).alias("ll"))
    v = v.filter(F.col("i") >= k_period - 1)
    k = F.when(F.col("hh") == F.col("ll"), F.lit(50.0)).otherwise(
        (F.col("close") - F.col("ll")) / (F.col("hh") - F.col("ll")) * 100)
    v = v.withColumn("k", _r(k, 2))
    fd = _frame(d_period)
    cnt = F.count("k").over(fd)
    d = F.when(cnt >= d_period, _r(F.avg("k").over(fd), 4))
    return v.select("symbol", "trade_date", "k", d.alias("d"))


def cci(s: DataFrame, p: int = 20) -> DataFrame:
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    f = _frame(p)
    v = s.select("symbol", "trade_date", _bar().alias("i"), tp.alias("tp"))
    v = v.select("*", F.avg("tp").over(f).alias("avg"), F.collect_list("tp").over(f).alias("win"))
    v = v.filter(F.col("i") >= p - 1)
    mad = F.aggregate("win", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("avg"))) / F.lit(float(p))
    val = F.when(mad == 0, F.lit(0.0)).otherwise((F.col("tp") - F.col("avg")) / (F.lit(0.015) * mad))
    return v.select("symbol", "trade_date", _r(val, 2).alias("value"))


def williams_r(s: DataFrame, p: int = 14) -> DataFrame:
    f = _frame(p)
    v = s.select("symbol", "trade_date", _bar().alias("i"), "close",
                 F.max("high").over(f).alias("hh"), F.min("low").over(f).alias("ll"))
    v = v.filter(F.col("i") >= p - 1)
    val = F.when(F.col("hh") == F.col("ll"), F.lit(-50.0)).otherwise(
        (F.col("hh") - F.col("close")) / (F.col("hh") - F.col("ll")) * -100)
    return v.select("symbol", "trade_date", _r(val, 2).alias("value"))


def mfi(s: DataFrame, p: int = 14) -> DataFrame:
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    v = s.select("symbol", "trade_date", _bar().alias("i"), tp.alias("tp"),
                 F.coalesce("volume", F.lit(0)).alias("vol"))
    v = v.select("*", F.lag("tp").over(_w()).alias("ptp"), (F.col("tp") * F.col("vol")).alias("flow"))
    f = _frame(p)
    pos = F.sum(F.when(F.col("tp") >= F.col("ptp"), F.col("flow")).otherwise(F.lit(0.0))).over(f)
    neg = F.sum(F.when(F.col("tp") < F.col("ptp"), F.col("flow")).otherwise(F.lit(0.0))).over(f)
    v = v.select("*", pos.alias("pos"), neg.alias("neg")).filter(F.col("i") >= p)
    val = F.when(F.col("neg") == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + F.col("pos") / F.col("neg")))
    return v.select("symbol", "trade_date", _r(val, 2).alias("value"))


def obv(s: DataFrame) -> DataFrame:
    vol = F.coalesce("volume", F.lit(0)).cast("bigint")
    prev = F.lag("close").over(_w())
    signed = (F.when(prev.isNull(), F.lit(0)).when(F.col("close") > prev, vol)
              .when(F.col("close") < prev, -vol).otherwise(F.lit(0))).cast("bigint")
    v = s.select("symbol", "trade_date", signed.alias("sv"))
    run = F.sum("sv").over(_w().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return v.select("symbol", "trade_date", run.cast("bigint").alias("value"))


def roc(s: DataFrame, p: int = 12) -> DataFrame:
    base = F.lag("close", p).over(_w())
    v = s.select("symbol", "trade_date", "close", base.alias("b")).filter(F.col("b").isNotNull())
    val = F.when(F.col("b") == 0, F.lit(0.0)).otherwise((F.col("close") - F.col("b")) / F.col("b") * 100)
    return v.select("symbol", "trade_date", _r(val, 2).alias("value"))


def cmf(s: DataFrame, p: int = 20) -> DataFrame:
    rng = F.col("high") - F.col("low")
    mfm = F.when(rng == 0, F.lit(0.0)).otherwise(((F.col("close") - F.col("low")) - (F.col("high") - F.col("close"))) / rng)
    vol = F.coalesce("volume", F.lit(0)).cast("double")
    f = _frame(p)
    v = s.select("symbol", "trade_date", _bar().alias("i"), (mfm * vol).alias("mv"), vol.alias("vol"))
    v = v.select("*", F.sum("mv").over(f).alias("smv"), F.sum("vol").over(f).alias("sv")).filter(F.col("i") >= p - 1)
    val = F.when(F.col("sv") == 0, F.lit(0.0)).otherwise(F.col("smv") / F.col("sv"))
    return v.select("symbol", "trade_date", _r(val, 4).alias("value"))


def vwap(s: DataFrame) -> DataFrame:
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    vol = F.coalesce("volume", F.lit(0)).cast("double")
    run = _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = s.select("symbol", "trade_date", F.sum(tp * vol).over(run).alias("pv"), F.sum(vol).over(run).alias("cv"))
    v = v.filter(F.col("cv") > 0)
    return v.select("symbol", "trade_date", _r(F.col("pv") / F.col("cv"), 4).alias("value"))


# --------------------------------------------------------------------------- recurrences (pandas per symbol)

def round_half(x: float | None, d: int) -> float | None:
    if x is None or (isinstance(x, float) and (np.isnan(x) or np.isinf(x))):
        return None
    q = Decimal(1).scaleb(-d)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP))


def ema_values(values: list[float], p: int) -> list[float | None]:
    """EMA seeded with the mean of the first p values; None before bar p-1."""
    out: list[float | None] = [None] * len(values)
    if len(values) < p:
        return out
    k = 2 / (p + 1)
    e = sum(values[:p]) / p
    out[p - 1] = e
    for i in range(p, len(values)):
        e = values[i] * k + e * (1 - k)
        out[i] = e
    return out


def _ema_on_defined(values: list[float | None], p: int) -> list[float | None]:
    """EMA applied to the defined (non-None) tail of a series, aligned back."""
    start = next((i for i, v in enumerate(values) if v is not None), len(values))
    tail = ema_values([v for v in values[start:]], p)
    return [None] * start + tail


def _rounded(vals, d):
    return [None if v is None else round_half(v, d) for v in vals]


def _ema_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    e = _rounded(ema_values(pdf["close"].tolist(), p), 4)
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": e})


def _dema_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    e1 = _rounded(ema_values(pdf["close"].tolist(), p), 4)
    e2 = _rounded(_ema_on_defined(e1, p), 4)
    val = [None if a is None or b is None else round_half(2 * a - b, 4) for a, b in zip(e1, e2)]
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": val})


def _tema_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    e1 = _rounded(ema_values(pdf["close"].tolist(), p), 4)
    e2 = _rounded(_ema_on_defined(e1, p), 4)
    e3 = _rounded(_ema_on_defined(e2, p), 4)
    val = [None if a is None or b is None or c is None else round_half(3 * a - 3 * b + c, 4)
           for a, b, c in zip(e1, e2, e3)]
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": val})


def _macd_frame(pdf: pd.DataFrame, fast: int, slow: int, signal: int) -> pd.DataFrame:
    closes = pdf["close"].tolist()
    f = _rounded(ema_values(closes, fast), 4)
    s = _rounded(ema_values(closes, slow), 4)
    raw = [None if a is None or b is None else a - b for a, b in zip(f, s)]
    sig = _ema_on_defined(raw, signal)
    macd = _rounded(raw, 4)
    sig_r = _rounded(sig, 4)
    hist = [None if m is None or g is None else round_half(m - g, 4) for m, g in zip(macd, sig_r)]
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"],
                         "macd": macd, "signal": sig_r, "histogram": hist})


def _rsi_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    c = pdf["close"].tolist()
    out = [None] * len(c)
    if len(c) > p:
        d = [c[i] - c[i - 1] for i in range(1, len(c))]
        g = sum(max(x, 0.0) for x in d[:p]) / p
        lo = sum(max(-x, 0.0) for x in d[:p]) / p
        out[p] = _rsi_value(g, lo)
        for i in range(p + 1, len(c)):
            x = d[i - 1]
            g = (g * (p - 1) + max(x, 0.0)) / p
            lo = (lo * (p - 1) + max(-x, 0.0)) / p
            out[i] = _rsi_value(g, lo)
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": out})


def _rsi_value(g: float, lo: float) -> float:
    return 100.0 if lo == 0 else round_half(100 - 100 / (1 + g / lo), 2)


def _true_range(h, lo, c):
    return [None] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(c))]


def _atr_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    h, lo, c = pdf["high"].tolist(), pdf["low"].tolist(), pdf["close"].tolist()
    out = [None] * len(c)
    if len(c) > p:
        tr = _true_range(h, lo, c)
        atr = sum(tr[1:p + 1]) / p
        out[p] = round_half(atr, 4)
        for i in range(p + 1, len(c)):
            atr = (atr * (p - 1) + tr[i]) / p
            out[i] = round_half(atr, 4)
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": out})


def _adx_frame(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    """ADX stamped on the bar it belongs to (first value at bar 2p-1)."""
    h, lo, c = pdf["high"].tolist(), pdf["low"].tolist(), pdf["close"].tolist()
    n = len(c)
    out = [None] * n
    if n >= 2 * p + 1:
        tr = _true_range(h, lo, c)
        pdm, mdm = [None], [None]
        for i in range(1, n):
            up, down = h[i] - h[i - 1], lo[i - 1] - lo[i]
            pdm.append(up if up > down and up > 0 else 0.0)
            mdm.append(down if down > up and down > 0 else 0.0)
        s_tr, s_p, s_m = sum(tr[1:p + 1]), sum(pdm[1:p + 1]), sum(mdm[1:p + 1])
        dx = [None] * n

        def dx_of(st, sp, sm):
            pdi = 0.0 if st == 0 else 100 * sp / st
            mdi = 0.0 if st == 0 else 100 * sm / st
            tot = pdi + mdi
            return 0.0 if tot == 0 else 100 * abs(pdi - mdi) / tot

        dx[p] = dx_of(s_tr, s_p, s_m)
        for i in range(p + 1, n):
            s_tr = s_tr - s_tr / p + tr[i]
            s_p = s_p - s_p / p + pdm[i]
            s_m = s_m - s_m / p + mdm[i]
            dx[i] = dx_of(s_tr, s_p, s_m)
        adx = sum(dx[p:2 * p]) / p
        out[2 * p - 1] = round_half(adx, 2)
        for i in range(2 * p, n):
            adx = (adx * (p - 1) + dx[i]) / p
            out[i] = round_half(adx, 2)
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": out})


def _psar_frame(pdf: pd.DataFrame, step: float, cap: float) -> pd.DataFrame:
    h, lo = pdf["high"].tolist(), pdf["low"].tolist()
    n = len(h)
    out = [None] * n
    if n:
        long_, sar, ep, af = True, lo[0], h[0], step
        for i in range(1, n):
            sar = sar + af * (ep - sar)
            if long_:
                sar = min(sar, lo[i - 1], lo[i - 2] if i >= 2 else lo[i - 1])
                if lo[i] < sar:
                    long_, sar, ep, af = False, ep, lo[i], step
                elif h[i] > ep:
                    ep, af = h[i], min(af + step, cap)
            else:
                sar = max(sar, h[i - 1], h[i - 2] if i >= 2 else h[i - 1])
                if h[i] > sar:
                    long_, sar, ep, af = True, ep, h[i], step
                elif lo[i] < ep:
                    ep, af = lo[i], min(af + step, cap)
            out[i] = round_half(sar, 4)
    return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"], "value": out})


VALUE_SCHEMA = "symbol string, trade_date date, value double"


def _per_symbol(s: DataFrame, frame_fn, schema: str = VALUE_SCHEMA, value_cols=("value",)) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        out = frame_fn(pdf)
        keep = out[list(value_cols)].notna().any(axis=1)
        return out[keep]
    cols = s.select("symbol", "trade_date", "high", "low", "close", "volume")
    return cols.groupBy("symbol").applyInPandas(run, schema)


def ema(s: DataFrame, p: int = 50) -> DataFrame:
    return _per_symbol(s, lambda d: _ema_frame(d, p))


def dema(s: DataFrame, p: int = 20) -> DataFrame:
    return _per_symbol(s, lambda d: _dema_frame(d, p))


def tema(s: DataFrame, p: int = 20) -> DataFrame:
    return _per_symbol(s, lambda d: _tema_frame(d, p))


def macd(s: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    return _per_symbol(s, lambda d: _macd_frame(d, fast, slow, signal),
                       "symbol string, trade_date date, macd double, signal double, histogram double",
                       ("macd",))


def rsi(s: DataFrame, p: int = 14) -> DataFrame:
    return _per_symbol(s, lambda d: _rsi_frame(d, p))


def atr(s: DataFrame, p: int = 14) -> DataFrame:
    return _per_symbol(s, lambda d: _atr_frame(d, p))


def adx(s: DataFrame, p: int = 14) -> DataFrame:
    return _per_symbol(s, lambda d: _adx_frame(d, p))


def parabolic_sar(s: DataFrame, step: float = 0.02, cap: float = 0.2) -> DataFrame:
    return _per_symbol(s, lambda d: _psar_frame(d, step, cap))


# --------------------------------------------------------------------------- dispatcher

# name -> (function, default period or None when the indicator takes none)
REGISTRY = {
    "sma": (sma, 20), "ema": (ema, 50), "wma": (wma, 20), "dema": (dema, 20), "tema": (tema, 20),
    "vwap": (vwap, None), "bb": (bollinger, 20), "envelope": (envelope, 20), "psar": (parabolic_sar, None),
    "ichimoku": (ichimoku, None), "rsi": (rsi, 14), "macd": (macd, None), "stochastic": (stochastic, 14),
    "cci": (cci, 20), "williamsR": (williams_r, 14), "mfi": (mfi, 14), "adx": (adx, 14), "obv": (obv, None),
    "atr": (atr, 14), "roc": (roc, 12), "cmf": (cmf, 20),
}


def indicator(s: DataFrame, name: str, period: int | None = None) -> DataFrame | None:
    """Result of a registered indicator, or None for an unknown name."""
    if name not in REGISTRY:
        return None
    fn, default = REGISTRY[name]
    if default is None:
        return fn(s)
    return fn(s, period or default)


def indicator_lines(s: DataFrame, name: str, period: int | None = None) -> DataFrame:
    """Long format ``symbol, trade_date, line, value``: one row per non-null output column."""
    out = indicator(s, name, period)
    spark = s.sparkSession
    if out is None:
        return spark.createDataFrame([], "symbol string, trade_date date, line string, value double")
    lines = [c for c in out.columns if c not in ("symbol", "trade_date")]
    packed = F.explode(F.array(*[F.struct(F.lit(c).alias("line"), F.col(c).cast("double").alias("value"))
                                 for c in lines]))
    return (out.select("symbol", "trade_date", packed.alias("x"))
            .select("symbol", "trade_date", "x.line", "x.value").filter(F.col("value").isNotNull()))
