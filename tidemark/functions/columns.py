"""Scalar column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through the optimizer like any other column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound for an epoch value written in seconds: anything below 10^12 is
# read as seconds, anything at or above as milliseconds.
EPOCH_MS_THRESHOLD = 10 ** 12

# Far-future end of an open type-2 version.
OPEN_END = "2999-12-31 23:59:59"

# Market local time is UTC+7 (no daylight saving).
LOCAL_OFFSET_HOURS = 7

SYMBOL_PATTERN = "^[A-Z0-9]{1,15}$"

LONG_MIN = -(2 ** 63)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def clean_symbol(c) -> Column:
    """Ticker as stored everywhere downstream: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def is_valid_symbol(c) -> Column:
    return col(c).rlike(SYMBOL_PATTERN)


def epoch_ms(c) -> Column:
    """Epoch value in milliseconds; values below 10^12 are seconds."""
    c = col(c)
    return F.when(c < F.lit(EPOCH_MS_THRESHOLD), c * F.lit(1000)).otherwise(c)


def floor_ms(c, minutes: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``minutes`` since the epoch."""
    step = F.lit(minutes * 60_000)
    c = col(c)
    return c - F.pmod(c, step)


def ms_to_ts(c) -> Column:
    """Epoch milliseconds to TIMESTAMP, keeping the milliseconds."""
    return F.timestamp_millis(col(c).cast("bigint"))


def utc_date_ms(c) -> Column:
    """UTC calendar date of an epoch-millisecond value (session zone is UTC)."""
    return F.to_date(ms_to_ts(c))


def local_ts(c) -> Column:
    """Shift a UTC timestamp to market local wall time (UTC+7)."""
    return col(c) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def local_date(c) -> Column:
    return F.to_date(local_ts(c))


def date_key(c) -> Column:
    """yyyymmdd integer key of a date."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def surrogate_key(*cols) -> Column:
    """Stable positive 60-bit key from the business key columns.

    First 15 hex digits of the MD5 of the '~'-joined values; reproducible in
    any engine that has MD5, and stable across reruns.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("~", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def nulls_low(c) -> Column:
    """Map null to the lowest long so it sorts below every value in a max()."""
    return F.coalesce(col(c), F.lit(LONG_MIN))


def symbol_class(c) -> Column:
    """Instrument type of a cleaned symbol."""
    c = col(c)
    return (F.when(c.startswith("VN30F"), F.lit("derivative"))
            .when(c.isin(*INDEX_SYMBOLS), F.lit("index"))
            .otherwise(F.lit("stock")))


# Index tickers listed as instruments of type 'index'.
INDEX_SYMBOLS = ["VNINDEX", "VN30", "HNX", "HNXLCAP", "HNXSMCAP", "HNXFIN", "HNX30", "UPCOM", "VNXALL"]


def proto_seconds(c) -> Column:
    """Epoch seconds (DOUBLE) from JSON text holding a number or a ``{seconds, nanos}``
    object (either capitalisation; a missing part counts as 0); null when neither."""
    t = col(c).cast("string")

    def part(name):
        return F.coalesce(F.get_json_object(t, f"$.{name.capitalize()}"),
                          F.get_json_object(t, f"$.{name}")).try_cast("double")

    is_obj = F.ltrim(t).startswith("{")
    return F.when(is_obj, F.coalesce(part("seconds"), F.lit(0.0)) + F.coalesce(part("nanos"), F.lit(0.0)) * 1e-9
                  ).otherwise(t.try_cast("double"))


def flat_levels(df, side: str, depth: int = 10) -> Column:
    """Book levels of one side from flattened columns (``bidPrice01``/``bidVolume01`` or
    ``bestBidPrice01``/``bestBidQtty01``, ``offer`` likewise) as an array of
    ``struct(price, quantity)``, best first; levels without a (non-zero) price are left out."""
    cap = side.capitalize()
    names = set(df.columns)

    def first(*cands):
        got = [F.col(n) for n in cands if n in names]
        return F.coalesce(*got) if len(got) > 1 else (got[0] if got else F.lit(None))

    levels = []
    for i in range(1, depth + 1):
        k = f"{i:02d}"
        price = first(f"{side}Price{k}", f"best{cap}Price{k}").cast("double")
        qty = first(f"{side}Volume{k}", f"best{cap}Qtty{k}").cast("bigint")
        levels.append(F.struct(price.alias("price"), F.coalesce(qty, F.lit(0)).alias("quantity")))
    return F.filter(F.array(*levels), lambda x: x["price"].isNotNull() & (x["price"] != 0))


def to_payload(df, cols=None) -> Column:
    """Compact JSON text of a row: dates and timestamps as ISO text, decimals as text
    (no rounding through floating point), binary as hex."""
    from pyspark.sql import types as T
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    parts = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts))


def source_list(c) -> Column:
    """Aggregate: the distinct non-null values of ``c`` in a group, sorted and comma-joined
    (which feeds contributed to a row). Bounded by the number of distinct values."""
    return F.concat_ws(",", F.sort_array(F.collect_set(col(c))))
