"""Handle exact duplicate rows, such as those left by reloaded files.

A few duplicates are harmless, and dropping them late is cheaper than shuffling the whole table. A
row with more duplicates than one task should hold must be deduplicated up front: the duplicates
can't be sliced, and they compress so well that Spark underestimates their size when splitting a
skewed join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

MIN_SLICE_SETTING = "spark.cardsentry.minSliceRows"
MIN_SLICE_ROWS = 50_000
# A group is considered large if at least this many of its rows appear in a sample.
SAMPLED_ROWS = 40


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a group is worth splitting."""
    return int(spark.conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS)))


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count in `count_col`."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def without_piles(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate `df` if a sample of `id_col` shows heavy duplication; otherwise return it as is.

    Use only where duplicates don't affect the result.
    """
    duplicate_threshold = get_min_slice_rows(df.sparkSession)
    sample_threshold = min(SAMPLED_ROWS, duplicate_threshold)
    sample_counts = (
        df.select(id_col)
        .sample(sample_threshold / duplicate_threshold, 1)
        .groupBy(id_col)
        .count()
    )
    return (
        df
        if sample_counts.where(col("count") >= sample_threshold).isEmpty()
        else df.distinct()
    )
