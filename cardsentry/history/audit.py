"""Integrity checks and source reconciliation for the SCD2 history tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from cardsentry.functions.times import timestamp_ntz_lit, seconds_between
from cardsentry.functions.versions import (
    DELETED,
    change_time,
    explode_column_diffs,
    is_current,
    is_live,
    is_open,
)
from cardsentry.history.dimensions import Dimension
from cardsentry.history.repair import rebuild_history_from_snapshots
from cardsentry.operators.joins import lookup, null_safe_anti_join
from cardsentry.operators.sequences import Sequencer
from cardsentry.sources.tables import TableSource

_AUDIT_KEY_COLUMNS = ["dimension", "business_key"]


def find_integrity_violations(
    tables: TableSource, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return violation counts for each key with an invalid history. Valid keys are omitted.

    Checks for duplicates, inverted or overlapping intervals, gaps, and zero or multiple open versions.
    """
    order_cols = ["effective_from", "effective_to", "fingerprint"]
    version_dfs, deduped_dfs = [], []
    for dimension in dimensions:
        history_df = tables.read(dimension.history)
        row_hash = xxhash64(*history_df.columns).alias("fingerprint")
        audit_cols = [*dimension.label(), "effective_from", "effective_to", row_hash]
        version_dfs.append(history_df.select(*audit_cols))
        deduped_dfs.append(
            history_df.groupBy(*history_df.columns).count().select(*audit_cols, "count")
        )

    sequencer = Sequencer.fit(
        reduce(DataFrame.union, version_dfs), _AUDIT_KEY_COLUMNS, order_cols
    )
    versions_df = sequencer.with_previous(
        reduce(DataFrame.union, deduped_dfs), ["effective_to"]
    )
    gap_s = seconds_between("prev1.effective_to", "effective_from")
    return (
        versions_df.groupBy(*_AUDIT_KEY_COLUMNS)
        .agg(
            count("*").alias("versions"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_if(is_open()).alias("open_versions"),
            count_if(col("effective_to") < col("effective_from")).alias("inverted"),
            count_if(gap_s <= 0).alias("overlap_count"),
            count_if(gap_s > 1).alias("gap_count"),
        )
        .where(
            "open_versions <> 1 OR repeated_rows + inverted + overlap_count + gap_count > 0"
        )
    )


def _key_status(if_current: str) -> Column:
    """Aggregate a key's versions to `if_current` if any is current, else `deleted` or `closed`."""
    is_deleted = is_open() & (col("deleted_flg") == DELETED)
    status = when(bool_or(is_current()), if_current).when(
        bool_or(is_deleted), "deleted"
    )
    return status.otherwise("closed").alias("status")


def find_broken_references(
    tables: TableSource, child: Dimension, foreign_key: str, parent: Dimension
) -> DataFrame:
    """Find current `child` versions whose `foreign_key` matches no current `parent` version.

    `status` is the parent's state (`deleted`, `closed` or `unknown`), or `empty` for a null key.
    """
    references_df = tables.read(child.history).where(is_current())
    references_df = references_df.select(
        *child.label(), col(foreign_key).alias("parent_key")
    ).distinct()
    parent_groups = tables.read(parent.history).groupBy(
        col(parent.key).alias("parent_key")
    )
    unmatched_status = when(col("parent_key").isNull(), "empty").otherwise("unknown")
    return (
        lookup(
            references_df,
            parent_groups.agg(_key_status(if_current="sound")),
            "parent_key",
            "left",
        )
        .withColumn("status", coalesce("status", unmatched_status))
        .where("status <> 'sound'")
    )


def compute_snapshot_turnover(
    dimension: Dimension, snapshots_df: DataFrame
) -> DataFrame:
    """Count each daily snapshot's keys, and those added, changed or removed since the previous one.

    A missing or unreadable branch file appears as a spike in removals.
    """
    versions_df = rebuild_history_from_snapshots(dimension, snapshots_df)
    sequencer = Sequencer([dimension.key], ["effective_from"])
    # Each rebuilt key has at most one version per snapshot, so there are no skewed keys to split.
    transitions_df = sequencer.with_previous(
        versions_df.withColumn("live", is_live()), ["live"]
    )
    counts_df = transitions_df.groupBy(col("effective_from").alias("create_dt")).agg(
        expr("count_if(live AND prev1.live IS NOT TRUE) AS added"),
        expr("count_if(live AND prev1.live) AS changed"),
        expr("count_if(NOT live) AS removed"),
    )
    turnover_df = (
        snapshots_df.select("create_dt")
        .distinct()
        .join(counts_df, "create_dt", "left")
        .fillna(0)
    )
    key_count = F.sum(col("added") - col("removed")).over(Window.orderBy("create_dt"))
    return turnover_df.select(
        "create_dt", key_count.alias("listed"), "added", "changed", "removed"
    )


def find_deleted_keys(
    dimension: Dimension, source_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Find history keys missing from the source and report whether each deletion is recorded."""
    history_keys_df = history_df.groupBy(dimension.key).agg(
        count("*").alias("versions"),
        F.max("effective_from").alias("last_effective_from"),
        _key_status(if_current="to_delete"),
    )
    deleted_df = history_keys_df.join(
        dimension.present_keys(source_df), dimension.key, "left_anti"
    )
    return deleted_df.select(
        *dimension.label(), "versions", "last_effective_from", "status"
    )


def detect_drift(
    dimension: Dimension,
    source_df: DataFrame,
    history_df: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Find source/history mismatches at or before the watermark, which incremental loads skip.

    Returns a row per differing column, or one with column `*` for a key without a current version.
    """
    key = dimension.key
    attributes = list(dimension.attributes)
    attributes_struct = struct(*attributes)
    processed_df = dimension.completed(
        source_df.where(change_time() <= timestamp_ntz_lit(watermark))
    )
    processed_df = processed_df.select(key, attributes_struct.alias("source"))
    current_df = history_df.where(is_current()).select(
        key, attributes_struct.alias("history")
    )

    mismatches_df = lookup(current_df, processed_df, key).select(
        *dimension.label(), explode_column_diffs("source", "history", attributes)
    )
    missing_df = null_safe_anti_join(processed_df, current_df, [key]).select(
        *dimension.label(), lit("*").alias("column_name")
    )
    drift_df = mismatches_df.distinct().unionByName(
        missing_df, allowMissingColumns=True
    )
    return drift_df.toDF(
        *_AUDIT_KEY_COLUMNS, "column_name", "source_value", "history_value"
    )
