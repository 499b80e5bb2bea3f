"""Deduplicate to one row per key, using map-side partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by `order_by`, then by the remaining columns; nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, then by the remaining columns; nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    tiebreak_cols = [c for c in columns if c not in keys and c not in order_by]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tiebreak_cols)).alias("_picked")
    )
    return deduplicated.select(*(c if c in keys else f"_picked.{c}" for c in columns))
