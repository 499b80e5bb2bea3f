"""Merge source changes into a slowly changing dimension (SCD Type 2) history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cardsentry.functions.times import timestamp_ntz_lit, add_seconds
from cardsentry.functions.versions import (
    DELETED,
    LIVE,
    OPEN_END,
    is_current,
    is_live,
    is_open,
)
from cardsentry.operators.joins import lookup, null_safe_anti_join
from cardsentry.schemas import VALIDITY_COLUMNS


def filter_changed_rows(
    staged: DataFrame, history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the staged rows whose key has no current version with the same tracked values."""
    return null_safe_anti_join(
        staged, history.where(is_current()), [key, *tracked_cols]
    )


def find_deleted_keys(
    history: DataFrame, source_keys: DataFrame, key: str
) -> DataFrame:
    """Return the keys that have a current version but are missing from `source_keys`."""
    current_keys = (
        history.where(is_current() & col(key).isNotNull()).select(key).distinct()
    )
    return current_keys.join(source_keys, key, "left_anti")


def merge_history(
    history: DataFrame,
    staged: DataFrame,
    source_keys: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Apply one load to `history` and return the full updated table.

    `staged` has one row per key, with its change time in `update_dt`; `source_keys` has one row per
    key still in the source. A staged key with new tracked values gets a version starting at its
    change time, and its open versions are closed one second earlier. A deleted key's current
    versions are closed before `load_time` and followed by open copies flagged as deleted. The
    merge is idempotent. Closed versions pass through without a shuffle.
    """
    changed_rows = filter_changed_rows(staged, history, key, tracked_cols)
    upserts = changed_rows.select(
        key, col("update_dt").alias("_at"), lit(False).alias("_gone")
    )
    # A live source may delete a key between the two reads. Upsert it now and delete it next load.
    present_keys = source_keys.select(key).union(staged.select(key))
    deletions = find_deleted_keys(history, present_keys, key).select(
        key, timestamp_ntz_lit(load_time), lit(True)
    )

    start = col("effective_from")
    deleted_flag = col("deleted_flg")
    open_end = timestamp_ntz_lit(OPEN_END)
    closed_validity = _build_validity_struct(
        start, add_seconds("_at", -1), deleted_flag
    )
    tombstone_validity = _build_validity_struct(col("_at"), open_end, lit(DELETED))
    updated_validity = (
        when(~col("_gone"), array(closed_validity))
        .when(col("_gone") & is_live(), array(closed_validity, tombstone_validity))
        .otherwise(array(_build_validity_struct(start, open_end, deleted_flag)))
    )
    new_validity = array(_build_validity_struct(col("update_dt"), open_end, lit(LIVE)))

    data_cols = [column for column in history.columns if column not in VALIDITY_COLUMNS]
    open_versions = lookup(
        history.where(is_open()), upserts.union(deletions), key, "left"
    )
    return (
        history.where(~is_open())
        .unionByName(open_versions.select(*data_cols, inline(updated_validity)))
        .unionByName(changed_rows.select(*data_cols, inline(new_validity)))
    )


def _build_validity_struct(start: Column, end: Column, deleted_flag: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for value, name in zip((start, end, deleted_flag), VALIDITY_COLUMNS)
        )
    )
