"""Reconcile the published report with alerts recomputed from the current tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, least, when

from cardsentry.fraud.owners import Versions
from cardsentry.fraud.report import REPORT_WATERMARK
from cardsentry.fraud.screening import RuleEngine
from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.history.marks import read_watermark
from cardsentry.schemas import PUBLISHED_REPORT, REPORT_COLUMNS
from cardsentry.sources.tables import TableSource


def reconcile(tables: TableSource, versions: Versions = Versions.ANY) -> DataFrame:
    """Compare published rows with recomputed alerts per day and rule, without modifying any table.

    Identical rows are matched one to one. Unmatched published rows are surplus. Unmatched alerts
    are missing if they are at or before the report watermark, and otherwise pending until the next
    publish. A day with surplus or missing rows for any rule needs a backfill.
    """
    published = tables.read(PUBLISHED_REPORT).selectExpr(
        *REPORT_COLUMNS, "1 AS stored", "0 AS fresh"
    )
    alerts = (
        RuleEngine(tables, versions=versions)
        .alerts()
        .selectExpr(*REPORT_COLUMNS, "0", "1")
    )
    # Comparing counts per distinct row matches duplicates without assigning row numbers.
    row_counts = published.union(alerts).groupBy(*REPORT_COLUMNS)
    row_counts = row_counts.agg(
        F.sum("stored").alias("stored"), F.sum("fresh").alias("fresh")
    )

    matched_count = least("stored", "fresh")
    is_due = col("event_dt") <= timestamp_ntz_lit(
        read_watermark(tables, REPORT_WATERMARK)
    )
    metrics = {
        "stored_rows": col("stored"),
        "alert_rows": col("fresh"),
        "matched_rows": matched_count,
        "surplus_rows": col("stored") - matched_count,
        "missing_rows": when(is_due, col("fresh") - matched_count).otherwise(0),
        "pending_rows": when(~is_due, col("fresh") - matched_count).otherwise(0),
    }
    totals = row_counts.groupBy("report_dt", "event_type")
    totals = totals.agg(*(F.sum(count).alias(name) for name, count in metrics.items()))
    has_mismatch = bool_or(col("surplus_rows") + col("missing_rows") > 0)
    return totals.withColumn(
        "needs_backfill", has_mismatch.over(Window.partitionBy("report_dt"))
    )


def find_days_to_backfill(
    tables: TableSource, versions: Versions = Versions.ANY
) -> list[date]:
    """Return the days that need a backfill, oldest first."""
    mismatches = reconcile(tables, versions).where("needs_backfill")
    return sorted(mismatches.agg(collect_set("report_dt")).first()[0])
