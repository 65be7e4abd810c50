"""Temporal (as-of-version) lookup of type-2 dimension rows.

Each fact row gets the dimension version of its key with
``valid_from <= ts < valid_to``. A join on the key with the range as a
residual condition would compare every fact of a key with every version of
that key, which explodes when a popular key has both many facts and many
versions. Instead facts and versions are put in one sequence per key ordered
by time (a version before a fact at the same instant), and each fact takes
the running latest version before it; the window is computed per key and
hour chunk with a carry from earlier chunks, so a key holding a large share
of the rows is still spread over many tasks. Versions of one key do not
overlap, so the latest version starting at or before ``ts`` is the only
candidate; it applies when ``ts`` is also before its ``valid_to``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .sequence import hour_chunk, running_max_with_carry

# Number of chunks the fact rows without a key or time are spread over.
LOOSE_SPREAD = 4096


def version_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   ts: str, take: Sequence[tuple[str, str]]) -> DataFrame:
    """Fact rows plus ``dim`` columns (``take`` = [(dim_col, out_name)]) of the version valid
    at ``fact[ts]``; null columns when no version is valid (left-join semantics, no row lost)."""
    fact_cols = fact.columns
    key_type = fact.schema[fact_key].dataType
    ver = F.struct(F.col("valid_from").alias("vf"), F.col("valid_to").alias("vt"),
                   *[F.col(src).alias(dst) for src, dst in take])
    ver_type = dim.select(ver.alias("v")).schema["v"].dataType
    row_type = fact.select(F.struct(*[F.col(f"`{c}`") for c in fact_cols]).alias("r")).schema["r"].dataType

    facts = fact.select(F.col(fact_key).alias("__k"), F.col(ts).alias("__t"), F.lit(1).alias("__kind"),
                        F.lit(None).cast(ver_type).alias("__ver"),
                        F.struct(*[F.col(f"`{c}`") for c in fact_cols]).alias("__row"))
    versions = (dim.filter(F.col(dim_key).isNotNull() & F.col("valid_from").isNotNull())
                .select(F.col(dim_key).cast(key_type).alias("__k"), F.col("valid_from").alias("__t"),
                        F.lit(0).alias("__kind"), ver.alias("__ver"),
                        F.lit(None).cast(row_type).alias("__row")))
    # facts without a key or time can match no version; they are spread over
    # many chunks by a hash of the row so they never pile up in one task
    loose = F.col("__k").isNull() | F.col("__t").isNull()
    chunk = F.when(loose, F.lit(-(2 ** 61)) - F.pmod(F.xxhash64("__row"), F.lit(LOOSE_SPREAD))
                   ).otherwise(hour_chunk("__t"))
    seq = running_max_with_carry(materialize(facts.unionByName(versions)), ["__k"], ["__t", "__kind"], "__ver",
                                 chunk, "__cur")
    valid = F.col("__t") < F.col("__cur.vt")
    return seq.filter(F.col("__kind") == 1).select(
        *[F.col(f"__row.`{c}`").alias(c) for c in fact_cols],
        *[F.when(valid, F.col(f"__cur.{dst}")).alias(dst) for _, dst in take])
