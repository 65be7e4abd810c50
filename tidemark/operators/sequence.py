"""Ordered-sequence operators that stay balanced under hot keys.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task;
when one symbol, container or series holds a large share of all rows that
task becomes the straggler of the whole job. These helpers split each key's
sequence into chunks (for example one per hour), run the window inside each
(key, chunk), and repair the chunk boundaries from a small per-chunk summary
(one row per key and chunk), so the per-task work is bounded by the chunk
size, not by the key size.

The summaries are aggregated from the windowed rows, which are already
partitioned by (key, chunk): the aggregate needs no shuffle of its own and
both branches share the one shuffle of the input, so the input is computed
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col


def _chunk_id(chunk: Column) -> Column:
    """Chunk id with null (rows whose order value is null, which sort first)
    mapped to a value below every real chunk, so those rows join their carry."""
    return F.coalesce(chunk.cast("bigint"), F.lit(-(2 ** 62)).cast("bigint"))


def previous_values(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    values: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row of the
    same key in ``order`` (a total order), plus ``has_prev``.

    ``chunk`` must be non-decreasing along ``order`` within a key.
    """
    key = list(key)
    d = df.withColumn("__chunk", _chunk_id(chunk))
    w = Window.partitionBy(*key, "__chunk").orderBy(*[col(o) for o in order])
    vals = F.struct(*[F.col(v) for v in values])
    d = (d.withColumn("__prev", F.lag(vals).over(w))
         .withColumn("__first", F.lag(F.lit(1)).over(w).isNull()))
    last = (d.groupBy(*key, "__chunk")
            .agg(F.max(F.struct(*[col(o).alias(f"__o{i}") for i, o in enumerate(order)],
                                vals.alias("v"))).alias("__last")))
    wk = Window.partitionBy(*key).orderBy("__chunk")
    carry = last.select(*key, "__chunk", F.lag(F.col("__last.v")).over(wk).alias("__carry"))
    d = d.join(carry, [*key, "__chunk"], "left")
    p = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    d = d.withColumn("__p", p)
    return d.select(*[F.col(f"`{c}`") for c in df.columns],
                    *[F.col("__p").getField(v).alias(f"prev_{v}") for v in values],
                    F.col("__p").isNotNull().alias("has_prev"))


def next_values(df: DataFrame, key: Sequence[str], order: Sequence[str],
                values: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``next_<v>`` for each value: the value on the next row of the same
    key in ``order`` (a total order), plus ``has_next``.

    ``chunk`` must be non-decreasing along ``order`` within a key.
    """
    key = list(key)
    d = df.withColumn("__chunk", _chunk_id(chunk))
    w = Window.partitionBy(*key, "__chunk").orderBy(*[col(o) for o in order])
    vals = F.struct(*[F.col(v) for v in values])
    d = (d.withColumn("__next", F.lead(vals).over(w))
         .withColumn("__final", F.lead(F.lit(1)).over(w).isNull()))
    first = (d.groupBy(*key, "__chunk")
             .agg(F.min(F.struct(*[col(o).alias(f"__o{i}") for i, o in enumerate(order)],
                                 vals.alias("v"))).alias("__first")))
    wk = Window.partitionBy(*key).orderBy("__chunk")
    carry = first.select(*key, "__chunk", F.lead(F.col("__first.v")).over(wk).alias("__carry"))
    d = d.join(carry, [*key, "__chunk"], "left")
    n = F.when(F.col("__final"), F.col("__carry")).otherwise(F.col("__next"))
    d = d.withColumn("__n", n)
    return d.select(*[F.col(f"`{c}`") for c in df.columns],
                    *[F.col("__n").getField(v).alias(f"next_{v}") for v in values],
                    F.col("__n").isNotNull().alias("has_next"))


def last_non_null(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str], chunk: Column) -> DataFrame:
    """Replace each of ``values`` by its last non-null value over the rows of
    the key up to and including the current one (forward fill), chunk by chunk.

    ``order`` must be a total order within a key and ``chunk`` non-decreasing
    along it.
    """
    key = list(key)
    d = df.withColumn("__chunk", _chunk_id(chunk))
    pos = [col(o) for o in order]
    tagged = {v: F.when(F.col(f"`{v}`").isNotNull(),
                        F.struct(*[p.alias(f"__o{i}") for i, p in enumerate(pos)],
                                 F.col(f"`{v}`").alias("v")))
              for v in values}
    w = (Window.partitionBy(*key, "__chunk").orderBy(*pos)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for i, v in enumerate(values):
        d = d.withColumn(f"__r{i}", F.max(tagged[v]).over(w))
    per_chunk = (d.groupBy(*key, "__chunk")
                 .agg(*[F.max(f"__r{i}").alias(f"__m{i}") for i in range(len(values))]))
    wk = (Window.partitionBy(*key).orderBy("__chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select(*key, "__chunk",
                             *[F.max(f"__m{i}").over(wk).alias(f"__c{i}") for i in range(len(values))])
    d = d.join(carry, [*key, "__chunk"], "left")
    filled = {v: F.greatest(f"__r{i}", f"__c{i}").getField("v") for i, v in enumerate(values)}
    return d.select(*[filled[c].alias(c) if c in filled else F.col(f"`{c}`") for c in df.columns])


def running_max_with_carry(df: DataFrame, key: Sequence[str], order: Sequence[str],
                           value: str, chunk: Column, out: str) -> DataFrame:
    """``out`` = running maximum of ``value`` (nulls ignored) over all rows of the
    key up to and including the current one, computed chunk by chunk."""
    key = list(key)
    d = df.withColumn("__chunk", _chunk_id(chunk))
    w = (Window.partitionBy(*key, "__chunk").orderBy(*[col(o) for o in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("__run", F.max(value).over(w))
    per_chunk = d.groupBy(*key, "__chunk").agg(F.max(value).alias("__cm"))
    wk = (Window.partitionBy(*key).orderBy("__chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select(*key, "__chunk", F.max("__cm").over(wk).alias("__carry"))
    d = d.join(carry, [*key, "__chunk"], "left")
    return d.withColumn(out, F.greatest("__run", "__carry")).drop("__chunk", "__run", "__carry")


def running_sum_with_carry(df: DataFrame, key: Sequence[str], order: Sequence[str],
                           value: str, chunk: Column, out: str) -> DataFrame:
    """``out`` = running sum of ``value`` over all rows of the key up to the current one."""
    key = list(key)
    d = df.withColumn("__chunk", _chunk_id(chunk))
    w = (Window.partitionBy(*key, "__chunk").orderBy(*[col(o) for o in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("__run", F.sum(value).over(w))
    per_chunk = d.groupBy(*key, "__chunk").agg(F.sum(value).alias("__cs"))
    wk = (Window.partitionBy(*key).orderBy("__chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select(*key, "__chunk", F.sum("__cs").over(wk).alias("__carry"))
    d = d.join(carry, [*key, "__chunk"], "left")
    return (d.withColumn(out, F.col("__run") + F.coalesce(F.col("__carry"), F.lit(0)))
            .drop("__chunk", "__run", "__carry"))


def hour_chunk(ts) -> Column:
    """Chunk id: the hour of a timestamp (seconds since epoch divided by 3600)."""
    return F.floor(F.unix_seconds(col(ts)) / 3600).cast("bigint")
