"""Indicators checked against independent pandas/numpy formulations on the real daily series."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tests.frames import data_dir
from tidemark.jobs import JOBS
from tidemark.operators import indicators as ind
from tidemark.plans.market import _gold


def rnd(x, d):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def series(spark):
    return ind.series(_gold(spark, data_dir("sf0.01"))).cache()


@pytest.fixture(scope="module")
def pdf(series):
    p = series.toPandas().sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    p["volume"] = p["volume"].fillna(0).astype(float)
    return p


def as_map(df, col="value"):
    return {(r.symbol, r.trade_date): r[col] for r in df.collect()}


def check(got, want, tol=1e-4):
    assert set(got) == set(want)
    bad = [k for k in want if not (got[k] == pytest.approx(want[k], abs=tol))]
    assert not bad, bad[:5]


def per_symbol(pdf, fn):
    out = {}
    for sym, g in pdf.groupby("symbol"):
        g = g.reset_index(drop=True)
        for i, v in fn(g):
            out[(sym, g.trade_date[i])] = v
    return out


def test_sma_wma_bollinger(series, pdf):
    p = 20

    def sma(g):
        m = g.close.rolling(p).mean()
        return [(i, rnd(m[i], 4)) for i in range(p - 1, len(g))]

    def wma(g):
        w = np.arange(1, p + 1)
        return [(i, rnd(np.dot(g.close[i - p + 1:i + 1], w) / w.sum(), 4)) for i in range(p - 1, len(g))]

    def upper(g):
        m, s = g.close.rolling(p).mean(), g.close.rolling(p).std(ddof=0)
        return [(i, rnd(m[i] + 2 * s[i], 4)) for i in range(p - 1, len(g))]

    check(as_map(ind.sma(series)), per_symbol(pdf, sma))
    check(as_map(ind.wma(series)), per_symbol(pdf, wma))
    check(as_map(ind.bollinger(series), "upper"), per_symbol(pdf, upper))


def test_ema_and_macd_follow_seeded_recurrence(series, pdf):
    def ema_list(x, p):
        if len(x) < p:
            return [None] * len(x)
        seeded = pd.Series([np.mean(x[:p])] + list(x[p:]))
        e = seeded.ewm(alpha=2 / (p + 1), adjust=False).mean().tolist()
        return [None] * (p - 1) + e

    def ema(g):
        e = ema_list(g.close.tolist(), 50)
        return [(i, rnd(v, 4)) for i, v in enumerate(e) if v is not None]

    check(as_map(ind.ema(series)), per_symbol(pdf, ema))

    def macd(g):
        f = [rnd(v, 4) for v in ema_list(g.close.tolist(), 12)]
        s = [rnd(v, 4) for v in ema_list(g.close.tolist(), 26)]
        raw = [a - b if a is not None and b is not None else None for a, b in zip(f, s)]
        return [(i, rnd(v, 4)) for i, v in enumerate(raw) if v is not None]

    check(as_map(ind.macd(series), "macd"), per_symbol(pdf, macd))


def test_rsi_and_atr_wilder(series, pdf):
    p = 14

    def rsi(g):
        d = g.close.diff()
        out = []
        if len(g) <= p:
            return out
        up, dn = d.clip(lower=0), (-d).clip(lower=0)
        G, L = up[1:p + 1].mean(), dn[1:p + 1].mean()
        for i in range(p, len(g)):
            if i > p:
                G = (G * (p - 1) + up[i]) / p
                L = (L * (p - 1) + dn[i]) / p
            out.append((i, 100.0 if L == 0 else rnd(100 - 100 / (1 + G / L), 2)))
        return out

    check(as_map(ind.rsi(series)), per_symbol(pdf, rsi), 0.011)

    def atr(g):
        pc = g.close.shift(1)
        tr = pd.concat([g.high - g.low, (g.high - pc).abs(), (g.low - pc).abs()], axis=1).max(axis=1)
        out = []
        if len(g) <= p:
            return out
        a = tr[1:p + 1].mean()
        for i in range(p, len(g)):
            if i > p:
                a = (a * (p - 1) + tr[i]) / p
            out.append((i, rnd(a, 4)))
        return out

    check(as_map(ind.atr(series)), per_symbol(pdf, atr))


def test_obv_roc_vwap_williams(series, pdf):
    def obv(g):
        s = np.sign(g.close.diff().fillna(0)) * g.volume
        return list(enumerate(s.cumsum().astype(int).tolist()))

    def roc(g):
        b = g.close.shift(12)
        return [(i, 0.0 if b[i] == 0 else rnd((g.close[i] - b[i]) / b[i] * 100, 2)) for i in range(12, len(g))]

    def vwap(g):
        tp = (g.high + g.low + g.close) / 3
        pv, cv = (tp * g.volume).cumsum(), g.volume.cumsum()
        return [(i, rnd(pv[i] / cv[i], 4)) for i in range(len(g)) if cv[i] > 0]

    def wr(g):
        hh, ll = g.high.rolling(14).max(), g.low.rolling(14).min()
        return [(i, -50.0 if hh[i] == ll[i] else rnd((hh[i] - g.close[i]) / (hh[i] - ll[i]) * -100, 2))
                for i in range(13, len(g))]

    check(as_map(ind.obv(series)), per_symbol(pdf, obv))
    check(as_map(ind.roc(series)), per_symbol(pdf, roc))
    check(as_map(ind.vwap(series)), per_symbol(pdf, vwap))
    check(as_map(ind.williams_r(series)), per_symbol(pdf, wr))


def test_parabolic_sar_small_trace(spark):
    rows = [("S", pd.Timestamp(f"2024-01-0{i + 1}").date(), 0.0, h, lo, 0.0, 0)
            for i, (h, lo) in enumerate([(10.0, 9.0), (11.0, 10.0), (12.0, 11.0), (11.0, 8.0)])]
    s = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                    "close double, volume long")
    assert [r.value for r in ind.parabolic_sar(s).orderBy("trade_date").collect()] == [9.0, 9.0, 12.0]


def test_adx_needs_2p_plus_1_bars_and_starts_at_2p_minus_1(series, pdf):
    got = ind.adx(series).toPandas()
    for sym, g in pdf.groupby("symbol"):
        mine = got[got.symbol == sym]
        if len(g) < 29:
            assert mine.empty
        else:
            assert mine.trade_date.min() == g.trade_date.iloc[27]


def test_indicator_lines_long_format(spark):
    lines = JOBS["indicator_lines"](spark, data_dir("sf0.01"))
    assert set(r.line for r in lines.select("line").distinct().collect()) == {"macd", "signal", "histogram"}
    empty = ind.indicator_lines(ind.series(_gold(spark, data_dir("sf0.01"))), "nope")
    assert empty.count() == 0
