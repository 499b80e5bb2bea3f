"""Tests for the stored alert table and report under reruns, interruptions and late-arriving data."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, date_sub, lit

from cardsentry import schemas
from cardsentry.fraud import report, sql
from cardsentry.fraud.incremental import (
    compute_alert_changes,
    compute_alerts_between,
    screen_latest_file,
)
from cardsentry.fraud.rules import DOCUMENT_RULES
from cardsentry.fraud.screening import RuleEngine
from cardsentry.history.marks import EMPTY_LOAD_WATERMARK, read_watermark
from cardsentry.session import materialize
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support.builders import START, holders, make_transaction, write_tables
from tests.support.compare import assert_rows_equal, connect
from tests.support.scans import count_scanned_rows

TODAY = date(2024, 3, 2)


def tries(card):
    return [
        make_transaction(f"{card} {n}", n, 50 - n, card, result="REJECT")
        for n in range(3)
    ]


@pytest.fixture(scope="module")
def alerts(spark, messy_dir):
    return materialize(RuleEngine(TableFolder(spark, messy_dir)).alerts())


def test_publish_interrupted_before_watermark_update_reruns_without_duplicates(
    spark, messy_dir, alerts
):
    warehouse = Warehouse.scratch(spark, messy_dir)
    expected = connect(messy_dir).sql(sql.FRAUD_REPORT_PUBLISH).fetchall()
    report.append_new_alerts(warehouse, alerts.where("transaction_id < '3'"), TODAY)
    for _ in range(2):
        report.publish(warehouse, alerts, TODAY)
        assert_rows_equal(report.read_report(warehouse), expected)
        assert read_watermark(warehouse, report.REPORT_WATERMARK) == max(
            row[0] for row in expected
        )


def test_publish_with_no_alerts_creates_missing_watermark(spark, empty_dir):
    warehouse = Warehouse.scratch(spark, empty_dir)
    report.publish(warehouse, schemas.ALERTS.empty(spark), TODAY)
    assert read_watermark(warehouse, report.REPORT_WATERMARK) == EMPTY_LOAD_WATERMARK


def test_backfill_overwrites_only_date_range_and_clears_days_without_alerts(
    spark, messy_dir, alerts
):
    warehouse = Warehouse.scratch(spark, messy_dir)
    start_date = date(2024, 2, 1)
    end_date = date(2024, 2, 15)
    stale_df = alerts.withColumns(
        {"report_dt": date_sub("report_dt", 5), "run_date": lit(start_date)}
    )
    stale_df = warehouse.replace(schemas.REPORT, stale_df).drop("run_date")
    watermark = read_watermark(warehouse, report.REPORT_WATERMARK)
    in_range = col("report_dt").between(start_date, end_date)

    for _ in range(2):
        report.backfill(warehouse, start_date, end_date, TODAY)
    expected_df = stale_df.where(~in_range).union(
        alerts.where(in_range).drop("transaction_id")
    )
    assert_rows_equal(report.read_report(warehouse), expected_df)
    assert read_watermark(warehouse, report.REPORT_WATERMARK) == watermark


def test_detects_patterns_that_cross_time_range_boundaries(spark, tmp_path):
    week_seconds = 7 * 86400
    rows = [
        *tries("waiting"),
        make_transaction("cashed", week_seconds, 1, "waiting"),
        *tries("interrupted"),
        make_transaction("between", 9, 500, "interrupted"),
        make_transaction("harmless", week_seconds, 1, "interrupted"),
        make_transaction("here", week_seconds + 60, card="moving"),
        make_transaction("there", week_seconds + 8659, card="moving", at="south"),
        make_transaction("back", week_seconds + 8660, card="moving"),
    ]
    tables = holders(["waiting", "interrupted", "moving"]) | {
        schemas.TRANSACTIONS: rows
    }
    start_time = START + timedelta(seconds=week_seconds)
    folder = TableFolder(spark, write_tables(tmp_path, tables))
    alerts_df = compute_alerts_between(
        folder, start_time, start_time + timedelta(seconds=60)
    )
    assert_rows_equal(alerts_df.select("transaction_id"), [("cashed",), ("there",)])


def test_late_arriving_file_adds_and_retracts_historical_alerts(spark, tmp_path):
    week_seconds = 7 * 86400

    def with_late_file_date(row):
        return (*row[:7], START.date() + timedelta(days=20), None)

    rows = [
        *tries("waiting"),
        with_late_file_date(
            make_transaction("cashed late", week_seconds, 1, "waiting")
        ),
        *tries("interrupted"),
        with_late_file_date(
            make_transaction("between", week_seconds, 500, "interrupted")
        ),
        make_transaction("cashed", 2 * week_seconds, 1, "interrupted"),
        make_transaction("here", 0, card="moving"),
        with_late_file_date(make_transaction("nowhere", 10, card="moving", at=None)),
        make_transaction("there", 20, card="moving", at="south"),
    ]
    tables = holders(["waiting", "interrupted", "moving"]) | {
        schemas.TRANSACTIONS: rows
    }
    warehouse = Warehouse.scratch(spark, write_tables(tmp_path, tables))
    expected = [
        ("added", "cashed late"),
        ("withdrawn", "cashed"),
        ("withdrawn", "there"),
    ]
    for _ in range(2):
        changes_df = screen_latest_file(warehouse).select(
            "change_type", "transaction_id"
        )
        assert_rows_equal(changes_df, expected)
        assert_rows_equal(
            warehouse.read(schemas.ALERTS), connect(tmp_path).sql(sql.FRAUD_ALERTS)
        )


def test_detects_probing_when_withdrawal_has_wrong_file_date(spark, tmp_path):
    withdrawal = make_transaction("cashed", 7 * 86400, 1, "waiting")
    rows = [*tries("waiting"), (*withdrawal[:7], START.date(), None)]
    folder = write_tables(tmp_path, holders(["waiting"]) | {schemas.TRANSACTIONS: rows})
    alerts_df = compute_alerts_between(TableFolder(spark, folder), withdrawal[1])
    assert_rows_equal(alerts_df.select("transaction_id"), [("cashed",)])


def test_single_day_screening_scans_older_partitions_once(spark, large_dir):
    warehouse = Warehouse.scratch(spark, large_dir)
    warehouse.compact(schemas.TRANSACTIONS)
    total_rows = warehouse.read(schemas.TRANSACTIONS).count()

    def count_scans(job):
        return count_scanned_rows(spark, schemas.TRANSACTIONS.name, job) / total_rows

    full_refresh_scans = count_scans(
        lambda: warehouse.replace(schemas.ALERTS, RuleEngine(warehouse).alerts())
    )
    one_day_scans = count_scans(
        lambda: materialize(compute_alerts_between(warehouse, datetime(2024, 2, 28)))
    )
    assert 0.9 < one_day_scans < 1.1 < full_refresh_scans
    assert (
        count_scans(lambda: materialize(RuleEngine(warehouse, DOCUMENT_RULES).alerts()))
        == 1
    )

    fact_df = warehouse.read(schemas.TRANSACTIONS)
    is_new = col("file_date") == date(2024, 2, 28)
    stored_df = fact_df.where(~is_new)
    new_df = fact_df.where(is_new)
    assert (
        count_scans(
            lambda: materialize(
                compute_alert_changes(RuleEngine(warehouse), stored_df, new_df)
            )
        )
        == 1
    )
