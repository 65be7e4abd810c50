"""Latest / earliest row per key.

Implemented as a ``max``/``min`` over a struct whose leading fields are the
ordering columns. That is an ordinary hash aggregate: Spark combines partial
results on the map side before the shuffle, so a key holding a third of all
rows still moves only one partial row per task instead of its whole group
(a ``row_number`` window would sort and buffer the whole group in one task).
Payload columns ride in the same struct, so ties on the ordering columns are
broken by the payload values and the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, payload, agg) -> DataFrame:
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_fields = [col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(f"`{c}`") for c in payload])
    out = df.groupBy(*keys).agg(agg(packed).alias("__m"))
    return out.select(*keys, *[F.col("__m").getField(c).alias(c) for c in payload])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence, payload=None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple (nulls lowest)."""
    return _pick(df, keys, order, payload, F.max)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence, payload=None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (nulls lowest)."""
    return _pick(df, keys, order, payload, F.min)
