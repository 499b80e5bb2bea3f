"""Export the report as plain Parquet, partitioned by day, for use by external tools.

Exports are append-only and write just the missing rows, so an interrupted run can be completed by
rerunning it, and unchanged partitions are left untouched.
"""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, to_json, xxhash64

from cardsentry.fraud.report import read_report
from cardsentry.functions.times import is_in_dates
from cardsentry.schemas import PUBLISHED_REPORT, REPORT_COLUMNS
from cardsentry.session import materialize
from cardsentry.sources import paths
from cardsentry.sources.warehouse import Warehouse


class StaleExportError(Exception):
    """Raised when the export contains rows no longer in the report, such as after a backfill."""

    def __init__(self, folders: list[str]):
        super().__init__(f"remove these folders and export again: {', '.join(folders)}")
        self.folders = folders


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` as plain Parquet, or return an empty DataFrame if it does not exist."""
    if not paths.exists(spark, folder):
        return PUBLISHED_REPORT.empty(spark)
    return spark.read.schema(PUBLISHED_REPORT.ddl).parquet(folder)


def export_report(warehouse: Warehouse, folder: str) -> list[date]:
    """Sync `folder` with the report by appending missing rows, and return the days with new rows.

    Duplicate rows are counted individually. Nothing in `folder` is ever deleted: if any partitions
    contain stale rows, `StaleExportError` is raised with their paths and nothing is written.
    """
    signed_dfs = (read_report(warehouse), 1), (read_export(warehouse.spark, folder), -1)
    combined_df = DataFrame.union(
        *(df.withColumn("lacking", lit(sign)) for df, sign in signed_dfs)
    )
    # Detect changed days by row count and checksum, so only their rows are shuffled.
    row_hash = xxhash64(to_json(struct(*REPORT_COLUMNS))).cast("decimal(20,0)")
    daily_diff_df = combined_df.groupBy("report_dt").agg(
        F.sum("lacking"), F.sum(col("lacking") * row_hash)
    )
    changed_days = sorted(
        day for day, *differences in daily_diff_df.collect() if any(differences)
    )

    changes = combined_df.where(is_in_dates("report_dt", changed_days)).groupBy(
        *REPORT_COLUMNS
    )
    changes = materialize(
        changes.agg(F.sum("lacking").alias("lacking")).where("lacking <> 0")
    )
    if (
        stale_days := changes.where("lacking < 0")
        .agg(collect_set("report_dt"))
        .first()[0]
    ):
        raise StaleExportError(
            [f"{folder}/report_dt={day}" for day in sorted(stale_days)]
        )

    new_df = (
        _replicate_rows(changes, "lacking")
        .select(*REPORT_COLUMNS)
        .hint("rebalance", "report_dt")
    )
    # Use a random attempt ID so this write can't commit files left behind by a killed job.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    new_df.write.options(**write_options).partitionBy("report_dt").mode(
        "append"
    ).parquet(folder)
    return changed_days


def _replicate_rows(
    df: DataFrame, count_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row `count_column` times, exploding in two stages to bound the array size."""
    chunks_df = df.withColumn(
        "_done", expr(f"explode(sequence(0, {count_column} - 1, {chunk_size}))")
    )
    copy_index = expr(
        f"explode(sequence(1, least({count_column} - _done, {chunk_size})))"
    )
    return chunks_df.withColumn("_copy", copy_index)
