"""Repair a corrupted SCD2 history: fix its intervals, roll it back, or rebuild it from snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, stack, struct, when

from cardsentry.functions.times import timestamp_ntz_lit, add_seconds
from cardsentry.functions.versions import DELETED, LIVE, OPEN_END, is_live, is_open
from cardsentry.history.dimensions import Dimension
from cardsentry.history.marks import rewind_watermark
from cardsentry.operators.joins import lookup
from cardsentry.operators.picks import keep_last_per_key
from cardsentry.operators.sequences import Sequencer
from cardsentry.sources.warehouse import Warehouse


def make_intervals_contiguous(history: DataFrame, key: str) -> DataFrame:
    """Remove gaps and overlaps between each key's versions, flagging changed rows as `repaired`.

    Versions with the same start are deduplicated, preferring the latest end, then non-deleted rows.
    The last version of each key keeps its `effective_to`.
    """
    flagged = history.withColumn("_live", is_live())
    deduped = keep_last_per_key(
        flagged, [key, "effective_from"], ["effective_to", "_live"]
    )
    with_next = Sequencer.fit(history, [key], ["effective_from"]).with_next(
        deduped, ["effective_from"]
    )
    new_end = coalesce(add_seconds("next.effective_from", -1), "effective_to")
    repaired = with_next.withColumns(
        {"effective_to": new_end, "repaired": new_end != col("effective_to")}
    )
    return repaired.select(*history.columns, "repaired")


def repair_intervals(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Overwrite the history with contiguous intervals and return it with the `repaired` flag."""
    repaired = make_intervals_contiguous(
        warehouse.read(dimension.history), dimension.key
    )
    return warehouse.replace(dimension.history.extended(repaired="boolean"), repaired)


def roll_back_history(history: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Drop versions that started after `as_of`, flagging those it reopens as `reopened`."""
    retained = history.where(col("effective_from") <= timestamp_ntz_lit(as_of))
    latest_starts = retained.groupBy(key).agg(
        F.max("effective_from").alias("_last_start")
    )
    was_open = expr("effective_from = _last_start") & (
        col("effective_to") >= timestamp_ntz_lit(as_of)
    )
    new_end = when(was_open, timestamp_ntz_lit(OPEN_END)).otherwise(col("effective_to"))
    return (
        lookup(retained, latest_starts, key)
        .withColumns({"effective_to": new_end, "reopened": was_open & ~is_open()})
        .select(*history.columns, "reopened")
    )


def roll_back(warehouse: Warehouse, dimension: Dimension, as_of: datetime) -> DataFrame:
    """Roll the stored history and watermark back to `as_of` and return the flagged history.

    The watermark is rewound first so that it is never ahead of the data.
    """
    rewind_watermark(warehouse, dimension.mark, as_of)
    rolled_back = roll_back_history(
        warehouse.read(dimension.history), dimension.key, as_of
    )
    return warehouse.replace(
        dimension.history.extended(reopened="boolean"), rolled_back
    )


def rebuild_history_from_snapshots(
    dimension: Dimension, snapshots: DataFrame
) -> DataFrame:
    """Rebuild the full history from daily snapshots, including updates, deletes and reinserts."""
    key = dimension.key
    state_columns = [*dimension.tracked, "_listed"]
    # One row per snapshot, so this unpartitioned window scales with days, not with data volume.
    snapshot_dates = snapshots.select("create_dt").distinct()
    snapshot_dates = snapshot_dates.withColumn(
        "_next", lead("create_dt").over(Window.orderBy("create_dt"))
    )

    # Each row marks its key as present now and deleted at the next snapshot, unless found there too.
    presence_events = stack(lit(2), "create_dt", lit(True), "_next", lit(False))
    candidate_states = (
        lookup(dimension.completed(snapshots), snapshot_dates, "create_dt")
        .select(
            key,
            "update_dt",
            *dimension.attributes,
            presence_events.alias("effective_from", "_listed")
        )
        .where("effective_from IS NOT NULL")
    )
    states = keep_last_per_key(
        candidate_states, [key, "effective_from"], ["_listed", "update_dt"]
    )

    snapshot_starts = snapshots.withColumnRenamed("create_dt", "effective_from")
    sequencer = Sequencer.fit(snapshot_starts, [key], ["effective_from"])
    is_unchanged = col("prev1").eqNullSafe(struct(state_columns))
    changes = sequencer.with_previous(states, state_columns).where(~is_unchanged)
    validity_columns = {
        "effective_to": coalesce(
            add_seconds("next.effective_from", -1), timestamp_ntz_lit(OPEN_END)
        ),
        "deleted_flg": when(col("_listed"), LIVE).otherwise(DELETED),
    }
    versions = sequencer.with_next(changes, ["effective_from"]).withColumns(
        validity_columns
    )
    return versions.select(*dimension.history.columns)
