"""Publish the fraud report, partitioned by day, by appending alerts after its watermark."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsentry.fraud.incremental import compute_alerts_between
from cardsentry.fraud.owners import Versions
from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.history.marks import Watermark, advance_watermarks, read_watermark
from cardsentry.schemas import PUBLISHED_REPORT, REPORT, REPORT_COLUMNS
from cardsentry.sources.warehouse import Warehouse

REPORT_WATERMARK = Watermark("MART", "REP_FRAUD")


def read_report(warehouse: Warehouse) -> DataFrame:
    """Read the report as consumers see it, without the `run_date` column."""
    return warehouse.read(PUBLISHED_REPORT)


def append_new_alerts(
    warehouse: Warehouse, alerts: DataFrame, run_date: date
) -> DataFrame:
    """Append alerts after the report watermark and return all published event times after it.

    Rows after the watermark that are already in the report, from a backfill or a run that stopped
    before saving the watermark, are not appended again. Identical alerts are counted individually.
    Rows without a run date were migrated from a legacy system and do not count as published alerts.
    """
    watermark = read_watermark(warehouse, REPORT_WATERMARK)
    is_new = (col("report_dt") >= watermark.date()) & (
        col("event_dt") > timestamp_ntz_lit(watermark)
    )

    def read_published() -> DataFrame:
        return warehouse.read(REPORT).where(is_new & col("run_date").isNotNull())

    new_alerts = alerts.where(is_new).select(*REPORT_COLUMNS)
    existing = read_published().select(*REPORT_COLUMNS)
    if not existing.isEmpty():
        new_alerts = new_alerts.exceptAll(existing)
    warehouse.append(REPORT, new_alerts.withColumn("run_date", lit(run_date)))
    return read_published().select("event_dt")


def publish(warehouse: Warehouse, alerts: DataFrame, run_date: date) -> None:
    """Append new alerts to the report, then advance its watermark to their latest event time."""
    advance_watermarks(
        warehouse, {REPORT_WATERMARK: append_new_alerts(warehouse, alerts, run_date)}
    )


def screen_and_publish(warehouse: Warehouse, run_date: date) -> None:
    """Screen only the period after the report watermark and publish its alerts."""
    publish(
        warehouse,
        compute_alerts_between(warehouse, read_watermark(warehouse, REPORT_WATERMARK)),
        run_date,
    )


def backfill(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    run_date: date,
    versions: Versions = Versions.ANY,
) -> None:
    """Rebuild the report for `first_day` to `last_day`. Other days and the watermark are unchanged."""
    period = datetime.combine(first_day, time.min), datetime.combine(last_day, time.max)
    rebuilt = compute_alerts_between(warehouse, *period, versions).withColumn(
        "run_date", lit(run_date)
    )
    warehouse.replace_days(REPORT, rebuilt, first_day, last_day)
