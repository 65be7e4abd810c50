"""Order-book columns: JSON level arrays and book metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col

LEVEL = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("quantity", T.LongType())])
LEVELS = T.ArrayType(LEVEL)


def parse_levels(c) -> Column:
    """JSON array text ``[{"price":..,"quantity":..}, ...]`` to array<struct<price,quantity>>."""
    return F.from_json(col(c), LEVELS)


def priced(levels) -> Column:
    """Levels whose price is not null, in stored order."""
    return F.filter(col(levels), lambda x: x["price"].isNotNull())


def best_bid(levels) -> Column:
    return F.array_max(F.transform(priced(levels), lambda x: x["price"]))


def best_ask(levels) -> Column:
    return F.array_min(F.transform(priced(levels), lambda x: x["price"]))


def depth(levels, n: int) -> Column:
    """Sum of quantities of the first ``n`` priced levels (0 when none)."""
    top = F.slice(F.coalesce(priced(levels), F.array().cast(LEVELS)), 1, n)
    return F.aggregate(top, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))


def total_qty(levels) -> Column:
    lv = F.coalesce(priced(levels), F.array().cast(LEVELS))
    return F.aggregate(lv, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))


def max_level_qty(levels) -> Column:
    lv = F.coalesce(priced(levels), F.array().cast(LEVELS))
    return F.array_max(F.transform(lv, lambda x: x["quantity"]))
