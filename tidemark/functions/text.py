"""Small text helpers that need Python's standard library (vectorised over Arrow batches)."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def unescape_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric) in short texts such as titles."""
    return s.map(lambda x: None if x is None else html.unescape(x))
