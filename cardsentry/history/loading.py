"""Incremental SCD2 loads: stage the changes, merge them, and only then advance the watermark."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.functions.versions import is_current
from cardsentry.history.dimensions import Dimension
from cardsentry.history.marks import advance_watermarks, read_watermark
from cardsentry.operators.scd2 import (
    merge_history,
    filter_changed_rows,
    find_deleted_keys,
)
from cardsentry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Extract:
    """A dimension's incremental extract: changed rows (`changes`) and current source `keys`."""

    dimension: Dimension
    source: DataFrame
    changes: DataFrame
    keys: DataFrame

    @classmethod
    def since(
        cls, dimension: Dimension, source_df: DataFrame, watermark: datetime
    ) -> "Extract":
        """Build a lazy extract of the rows changed after `watermark`, without staging it."""
        changes_df = dimension.changes(source_df, watermark)
        keys_df = dimension.present_keys(source_df)
        return cls(dimension, source_df, changes_df, keys_df)

    @classmethod
    def stage(
        cls, warehouse: Warehouse, dimension: Dimension, source_df: DataFrame
    ) -> "Extract":
        """Overwrite the dimension's staging table and key snapshot from `source_df`.

        Staging isolates the rest of the load from concurrent changes to the source database.
        """
        extract = cls.since(
            dimension, source_df, read_watermark(warehouse, dimension.mark)
        )
        changes_df = warehouse.replace(dimension.staging, extract.changes)
        return cls(
            dimension,
            source_df,
            changes_df,
            warehouse.replace(dimension.key_snapshot, extract.keys),
        )

    @property
    def latest(self) -> DataFrame:
        """The latest change for each key."""
        return self.dimension.latest(self.changes, self.source)

    @property
    def change_times(self) -> DataFrame:
        """The change timestamps used to advance the watermark once this extract is merged."""
        return self.changes.select("update_dt")

    def merged_into(self, history_df: DataFrame, load_time: datetime) -> DataFrame:
        """Return the full history with this extract merged. Deletes take effect at `load_time`."""
        key = self.dimension.key
        tracked_cols = self.dimension.tracked
        return merge_history(
            history_df, self.latest, self.keys, key, tracked_cols, load_time
        )

    def summary(self) -> DataFrame:
        """Return source and staged row counts for each key currently in the source."""
        staged_counts_df = self.changes.groupBy(self.dimension.key).agg(
            count("*").alias("staged_rows"), F.max("update_dt").alias("last_staged_dt")
        )
        return self.keys.join(staged_counts_df, self.dimension.key, "left").select(
            lit(self.dimension.mark.table_name).alias("source_table"),
            col(self.dimension.key).alias("business_key"),
            "source_rows",
            coalesce("staged_rows", lit(0)).alias("staged_rows"),
            "last_staged_dt",
        )

    def preview(self, history_df: DataFrame, load_time: datetime) -> DataFrame:
        """Dry-run the merge, returning the action and effective time per staged or deleted key."""
        dimension = self.dimension
        key = self.dimension.key
        latest_df = self.latest
        history_keys_df = history_df.groupBy(key).agg(
            bool_or(is_current()).alias("has_current")
        )
        changed_df = filter_changed_rows(latest_df, history_df, key, dimension.tracked)
        action = (
            when(col("has_current").isNull(), "new")
            .when(~col("has_current"), "reopened")
            .when(col("differs"), "changed")
            .otherwise("unchanged")
        )
        staged_df = (
            latest_df.join(history_keys_df, key, "left")
            .join(changed_df.select(key, lit(True).alias("differs")), key, "left")
            .select(*dimension.label(), action, "update_dt")
        )
        deleted_df = find_deleted_keys(history_df, self.keys, key).select(
            *dimension.label(), lit("deleted"), timestamp_ntz_lit(load_time)
        )
        return staged_df.union(deleted_df).toDF(
            "dimension", "business_key", "action", "effective_dt"
        )


def store_history(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    load_time: datetime,
) -> Extract:
    """Stage `source_df` and write the merged history. The caller must advance the watermark."""
    extract = Extract.stage(warehouse, dimension, source_df)
    merged_df = extract.merged_into(warehouse.read(dimension.history), load_time)
    warehouse.replace(dimension.history, merged_df)
    return extract


def load_history(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Run one dimension's incremental load end to end and return its history.

    A run that fails before the watermark is written is safe to retry: the same changes are staged
    again, and the merge is idempotent.
    """
    extract = store_history(warehouse, dimension, source_df, load_time)
    advance_watermarks(warehouse, {dimension.mark: extract.change_times})
    return warehouse.read(dimension.history)
