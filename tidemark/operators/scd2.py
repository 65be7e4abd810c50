"""Type-2 slowly changing dimension versions from a change log.

Input: one row per (key, instant) with the state columns and a delete flag.
Several changes of one entity at one instant must be collapsed before (see
``latest.latest_by``), which also guarantees there are no zero-length
versions.

A version opens at the entity's first non-delete change, at each change
whose state differs (null-safe) from the open version, and at the first
change after a delete. It closes at the next opening or delete; an open
version ends at the far-future sentinel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END
from ..session import materialize
from .sequence import hour_chunk, next_values, previous_values


def open_end_ts():
    """The far-future sentinel as a TIMESTAMP literal (session zone UTC)."""
    return F.expr(f"TIMESTAMP '{OPEN_END}'")


def scd2_versions(changes: DataFrame, key: str, instant: str, state: Sequence[str],
                  is_delete: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Versions ``key, *state, *extra, valid_from, valid_to, is_current``.

    ``instant`` must be a TIMESTAMP column unique per key. ``extra`` columns
    are carried from the opening change of each version.

    The previous and next change of a key are found per hour chunk with a
    carry across chunks, so an entity with a very long change history is not
    ordered inside one task. The input is materialized first because those
    passes read it more than once.
    """
    deleted = F.col(is_delete) if is_delete else F.lit(False)
    base = materialize(changes.select(key, instant, *state, *extra, deleted.alias("__del"),
                                      F.struct(*[F.col(c) for c in state]).alias("__state")))
    chunk = hour_chunk(instant)
    p = previous_values(base, [key], [instant], ["__state", "__del"], chunk)
    prev_deleted = F.coalesce(F.col("prev___del"), F.lit(False))
    opens = (~F.col("__del")) & (~F.col("has_prev") | prev_deleted
                                 | ~F.col("__state").eqNullSafe(F.col("prev___state")))
    # keep openings and deletes; the next kept row closes the version
    kept = (p.withColumn("__open", opens).filter(F.col("__open") | F.col("__del"))
            .drop("prev___state", "prev___del", "has_prev"))
    n = next_values(kept, [key], [instant], [instant], chunk)
    out = (n.withColumn("valid_to", F.coalesce(F.col(f"next_{instant}"), open_end_ts()))
           .filter(F.col("__open"))
           .withColumnRenamed(instant, "valid_from"))
    return out.select(key, *state, *extra, "valid_from", "valid_to",
                      (F.col("valid_to") == open_end_ts()).alias("is_current"))
