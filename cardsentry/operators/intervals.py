"""Merge, intersect and resolve overlaps in closed time intervals (both endpoints inclusive)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cardsentry.functions.times import epoch_seconds, seconds_between, add_seconds
from cardsentry.operators.joins import lookup
from cardsentry.operators.sequences import Sequencer

# 2 ** 39 seconds covers the full timestamp range, from year 1 to year 9999.
_TOP_LEVEL = 39


def merge_intervals(
    intervals: DataFrame,
    sequencer: Sequencer,
    end_col: str,
    max_gap_s: int,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_s` seconds apart.

    The sequencer's first order column is the interval start. Returns the keys, the merged start
    and end under their original column names, and `aggregates` computed per merged interval.
    """
    start_col = sequencer.order[0]
    with_max_end = sequencer.with_earlier_max(intervals, "_reached", col(end_col))
    is_within_gap = seconds_between("_reached", start_col) <= max_gap_s
    with_group_starts = with_max_end.withColumn(
        "_opens", when(is_within_gap, None).otherwise(col(start_col))
    )
    labelled = sequencer.with_earlier_max(with_group_starts, "_opened", col("_opens"))
    grouped = labelled.groupBy(
        *sequencer.keys, coalesce("_opens", "_opened").alias(start_col)
    )
    return grouped.agg(F.max(end_col).alias(end_col), *aggregates)


def intersect_versions(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join overlapping versions on `key`, setting each pair's validity period to the overlap."""
    right = right.withColumnsRenamed({"effective_from": "_from", "effective_to": "_to"})
    overlap_bounds = {
        "effective_from": greatest("effective_from", "_from"),
        "effective_to": least("effective_to", "_to"),
    }
    pairs = lookup(left, right, key).withColumns(overlap_bounds).drop("_from", "_to")
    return pairs.where("effective_from <= effective_to")


def resolve_overlapping_versions(
    versions: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Split each key's possibly overlapping versions into disjoint periods with one value each.

    At any time, the valid version with the latest start takes precedence, with ties broken by the
    greatest `value_col`. The selected version can change only when a version starts and becomes a
    candidate, or just after one ends, when an older version that is still valid may apply again.
    """
    versions = versions.select(key, value_col, "effective_from", "effective_to")
    sequencer = Sequencer.fit(versions, [key], ["effective_from"])
    versions = (
        versions.where("effective_from <= effective_to")
        .distinct()
        .withColumn("_rank", struct("effective_from", value_col))
    )
    overlaps = sequencer.with_next(versions, ["effective_from"]).where(
        "effective_to >= next.effective_from"
    )
    versions_to_resolve = lookup(
        versions, overlaps.select(key).distinct(), key, "left_semi"
    )

    after_end = add_seconds("effective_to", 1).alias("effective_from")
    change_points = (
        versions.select(key, "effective_from", "_rank")
        .unionByName(versions.select(key, after_end), allowMissingColumns=True)
        .unionByName(
            _find_covering_ranks(
                versions_to_resolve.select(key, after_end).distinct(),
                versions_to_resolve,
                key,
            )
        )
        .groupBy(key, "effective_from")
        .agg(F.max("_rank").alias("_rank"))
    )
    period_end = add_seconds("next.effective_from", -1).alias("effective_to")
    periods = sequencer.with_next(change_points, ["effective_from"]).where(
        "_rank IS NOT NULL"
    )
    return periods.select(key, f"_rank.{value_col}", "effective_from", period_end)


def _find_covering_ranks(points: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Return candidate ranks per point (`effective_from`), including its highest covering rank.

    Joining points directly to versions would be quadratic in the rows per key. Instead, as in a
    segment tree, each version is covered by aligned buckets of 1, 2, 4, ... seconds, at most two
    per level. Each bucket keeps only its maximum rank, and each point probes one bucket per level.
    """
    level = explode(sequence(lit(0), lit(_TOP_LEVEL))).alias("_level")
    start = epoch_seconds("effective_from")
    end = epoch_seconds("effective_to")
    buckets = (
        versions.select(key, "_rank", start.alias("_start"), end.alias("_end"), level)
        .withColumn("_first", expr("shiftright(_start - 1, _level) + 1"))
        .withColumn("_last", expr("shiftright(_end + 1, _level) - 1"))
        .where("_first <= _last")
        .withColumn("_cell", explode(array("_first", "_last")))
        .groupBy(key, "_level", "_cell")
        .agg(F.max("_rank").alias("_rank"))
    )
    probes = points.select(key, "effective_from", start.alias("_start"), level)
    probes = probes.withColumn("_cell", expr("shiftright(_start, _level)"))
    return lookup(probes, buckets, [key, "_level", "_cell"]).select(
        key, "effective_from", "_rank"
    )
