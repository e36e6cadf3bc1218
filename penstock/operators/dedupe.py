"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import quoted


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Null keys compare as equal.

    This uses an aggregation instead of a ranking window. Partial aggregation removes duplicates
    before the shuffle, so even a key that is repeated a billion times causes no skew.
    """
    payload = F.struct(*(quoted(name) for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        F.min_by(payload, order_by).alias("_first")
    )
    return deduplicated.select(*key_cols, "_first.*").select(*map(quoted, df.columns))
