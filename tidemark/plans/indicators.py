"""Indicator jobs: each reads the gold daily summary as the per-symbol series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import indicators as ind
from .market import _gold


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.series(_gold(spark, base_dir))


def ind_sma_job(spark, base_dir): return ind.sma(_series(spark, base_dir))
def ind_ema_job(spark, base_dir): return ind.ema(_series(spark, base_dir))
def ind_wma_job(spark, base_dir): return ind.wma(_series(spark, base_dir))
def ind_dema_job(spark, base_dir): return ind.dema(_series(spark, base_dir))
def ind_tema_job(spark, base_dir): return ind.tema(_series(spark, base_dir))
def ind_vwap_job(spark, base_dir): return ind.vwap(_series(spark, base_dir))
def ind_bollinger_job(spark, base_dir): return ind.bollinger(_series(spark, base_dir))
def ind_envelope_job(spark, base_dir): return ind.envelope(_series(spark, base_dir))
def ind_parabolic_sar_job(spark, base_dir): return ind.parabolic_sar(_series(spark, base_dir))
def ind_ichimoku_job(spark, base_dir): return ind.ichimoku(_series(spark, base_dir))
def ind_rsi_job(spark, base_dir): return ind.rsi(_series(spark, base_dir))
def ind_macd_job(spark, base_dir): return ind.macd(_series(spark, base_dir))
def ind_stochastic_job(spark, base_dir): return ind.stochastic(_series(spark, base_dir))
def ind_cci_job(spark, base_dir): return ind.cci(_series(spark, base_dir))
def ind_williams_r_job(spark, base_dir): return ind.williams_r(_series(spark, base_dir))
def ind_mfi_job(spark, base_dir): return ind.mfi(_series(spark, base_dir))
def ind_adx_job(spark, base_dir): return ind.adx(_series(spark, base_dir))
def ind_obv_job(spark, base_dir): return ind.obv(_series(spark, base_dir))
def ind_atr_job(spark, base_dir): return ind.atr(_series(spark, base_dir))
def ind_roc_job(spark, base_dir): return ind.roc(_series(spark, base_dir))
def ind_cmf_job(spark, base_dir): return ind.cmf(_series(spark, base_dir))


def indicator_lines_job(spark: SparkSession, base_dir: str, name: str = "macd",
                        period: int | None = None) -> DataFrame:
    return ind.indicator_lines(_series(spark, base_dir), name, period)
