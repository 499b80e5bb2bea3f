"""End-to-end tests comparing nightly runs with a statement-by-statement reference implementation."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem

from cardsentry import cli, schemas
from cardsentry.defaults import RUN_TIME
from cardsentry.feeds import FEED_TABLES
from cardsentry.fraud.report import read_report
from cardsentry.fraud.sql import FRAUD_ALERTS_AS_OF, REPORT_COLUMNS
from cardsentry.history.dimensions import CLIENTS, DIMENSIONS
from cardsentry.history.marks import EMPTY_LOAD_WATERMARK, read_watermark
from cardsentry.plans import queries
from cardsentry.plans.nightly import RUN_TIME_OF_DAY, NightlyJob
from cardsentry.plans.recovery import (
    PlannedStop,
    compute_control_totals,
    run_with_restarts,
    with_stop_after,
)
from cardsentry.plans.upkeep import (
    ALL_TABLES,
    compact_warehouse,
    find_superseded_folders,
)
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support import messy, plain_runs
from tests.support.builders import write_tree, read_tree
from tests.support.compare import assert_rows_equal, connect
from tests.support.plain_feeds import read_feed_files

LOADED_TABLES = [*FEED_TABLES, *(d.history for d in DIMENSIONS), schemas.REPORT]


@pytest.fixture
def job(spark, messy_dir, tmp_path):
    tables = TableFolder(spark, messy_dir)
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), tables, ignored=[schemas.REPORT]
    )
    return NightlyJob(warehouse, tables, filesystem=LocalFileSystem())


@pytest.fixture
def folders(tmp_path):
    return write_tree(tmp_path / "landing", messy.landing_files()), str(
        tmp_path / "archive"
    )


def run_reference_nightly(folder):
    connection = connect(folder)
    plain_runs.run_nightly_load(connection, read_feed_files(connection), RUN_TIME)
    return connection


def run_reference_backfill(folder):
    connection = connect(folder)
    files = read_feed_files(connection)
    days = sorted({file.day for file in files} - {None})
    for day in days:
        day_files = [file for file in files if (file.day or days[0]) == day]
        plain_runs.run_nightly_load(
            connection, day_files, datetime.combine(day, RUN_TIME_OF_DAY)
        )
    return connection, days


def assert_warehouse_equal(warehouse, connection):
    for table in [*LOADED_TABLES, schemas.ALERTS, schemas.LOAD_MARKS]:
        assert_rows_equal(warehouse.read(table), connection.table(table.name))


def test_daily_run_matches_reference_on_sample_data(spark, sample_dir):
    expected = run_reference_nightly(sample_dir).sql(
        "SELECT * EXCLUDE run_date FROM rep_fraud"
    )
    assert_rows_equal(queries.daily_run(spark, sample_dir), expected)


def test_restarts_and_reruns_match_uninterrupted_run(messy_dir, job, folders):
    expected = run_reference_nightly(messy_dir)
    initial_watermarks_df = job.warehouse.read(schemas.LOAD_MARKS)
    unchanged_watermark_filters = {
        schemas.TRANSACTIONS: "true",
        schemas.CARDS_HIST: "true",
        schemas.REPORT: "table_name = 'REP_FRAUD'",
    }
    for table, predicate in unchanged_watermark_filters.items():
        with pytest.raises(PlannedStop):
            with_stop_after(job, table).run(*folders, RUN_TIME)
        assert read_tree(folders[0]) == messy.landing_files()
        watermarks_df = job.warehouse.read(schemas.LOAD_MARKS)
        assert_rows_equal(
            watermarks_df.where(predicate), initial_watermarks_df.where(predicate)
        )

    for _ in range(2):
        job.run(*folders, RUN_TIME)
        assert_warehouse_equal(job.warehouse, expected)
    assert set(read_tree(folders[1])) == {
        f"{file.path}.backup" for file in read_feed_files(expected)
    }

    totals = {
        row.table_name: row for row in compute_control_totals(job.warehouse).collect()
    }
    assert {name: row.row_count for name, row in totals.items()} == {
        table.name: len(expected.table(table.name)) for table in LOADED_TABLES
    }
    expected_card_totals = expected.sql("""
        SELECT count(*), (SELECT max_update_dt FROM load_marks WHERE table_name = 'CARDS')
        FROM cards_hist WHERE effective_to = '9999-12-31'""")
    assert_rows_equal([totals["cards_hist"][2:]], expected_card_totals)
    assert totals["src_terminals"][2:] == (None, None)


def test_catch_up_resumes_from_first_incomplete_day(messy_dir, job, folders):
    expected, days = run_reference_backfill(messy_dir)
    written_tables = []

    def stop_on_second_day(table):
        written_tables.append(table)
        if written_tables.count(schemas.ALERTS) == 2:
            raise PlannedStop

    with pytest.raises(PlannedStop):
        replace(job, on_stored=stop_on_second_day).catch_up(*folders)
    assert job.catch_up(*folders) == days[1:]
    assert job.catch_up(*folders) == []
    assert_warehouse_equal(job.warehouse, expected)

    assert find_superseded_folders(job.warehouse)
    compact_warehouse(job.warehouse)
    assert find_superseded_folders(job.warehouse) == []
    assert len(list(Path(job.warehouse.root).glob("*/write=*"))) == len(ALL_TABLES)
    job.run(*folders, datetime.combine(days[-1], RUN_TIME_OF_DAY))
    assert_warehouse_equal(job.warehouse, expected)


def test_catch_up_matches_reference_on_sample_data(spark, sample_dir):
    expected, _ = run_reference_backfill(sample_dir)
    assert_rows_equal(
        queries.daily_run_catch_up(spark, sample_dir), expected.table("rep_fraud")
    )


def test_compaction_preserves_rows_without_increasing_file_count(spark, sample_dir):
    expected, _ = run_reference_backfill(sample_dir)
    compaction_stats = queries.warehouse_compaction(spark, sample_dir).collect()
    assert len(compaction_stats) == 10
    for row in compaction_stats:
        table = expected.sql(
            f"SELECT COLUMNS(lambda c: c <> 'run_date') FROM {row.table_name}"
        )
        assert (row.row_count, row.distinct_rows) == (len(table), len(table.distinct()))
        assert row.files_after <= row.files_before
    assert sum(r.bytes_after for r in compaction_stats) < 0.6 * sum(
        r.bytes_before for r in compaction_stats
    )


def test_restarted_run_row_counts_match_uninterrupted_run(spark, sample_dir):
    expected = run_reference_nightly(sample_dir)
    totals_df = queries.daily_run_restart(spark, sample_dir).select(
        "table_name", "row_count"
    )
    assert_rows_equal(
        totals_df,
        [(table.name, len(expected.table(table.name))) for table in LOADED_TABLES],
    )


def test_run_with_restarts_raises_if_planned_stop_is_not_reached(
    job, folders, monkeypatch
):
    monkeypatch.setattr(NightlyJob, "run", lambda *args: None)
    with pytest.raises(RuntimeError, match="without reaching its stop"):
        run_with_restarts(job, *folders, RUN_TIME, [schemas.REPORT])


def test_cli_bootstraps_empty_data_mart(spark, messy_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    cli.main(["bootstrap", *warehouse_args, "--bank-folder", messy_dir])
    warehouse = Warehouse(spark, str(tmp_path))
    assert all(warehouse.holds(table) for table in [*LOADED_TABLES, schemas.ALERTS])
    watermarks = {
        name: timestamp
        for _, name, timestamp in warehouse.read(schemas.LOAD_MARKS).collect()
    }
    assert len(watermarks) == 5
    assert (
        watermarks["TERMINALS"]
        == watermarks["REP_FRAUD"]
        == EMPTY_LOAD_WATERMARK
        < watermarks["CLIENTS"]
    )

    cli.main(["roll-back", *warehouse_args, "clients", "2020-01-01"])
    assert read_watermark(warehouse, CLIENTS.mark) == datetime(2020, 1, 1)
    cli.main(["totals", *warehouse_args])
    assert "|clients_hist|0|0|2020-01-01" in capsys.readouterr().out.replace(" ", "")


def test_cli_backfill_uses_selected_version_policy(spark, messy_dir, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path), "--initial", messy_dir]
    cli.main(
        ["backfill", *warehouse_args, "--versions", "as_of", "2024-02-16", "2024-02-19"]
    )
    expected = connect(messy_dir).sql(f"""
        SELECT {REPORT_COLUMNS} FROM ({FRAUD_ALERTS_AS_OF})
        WHERE report_dt BETWEEN '2024-02-16' AND '2024-02-19'""")
    assert_rows_equal(read_report(Warehouse(spark, str(tmp_path))), expected)


def test_backfill_resolves_reconciliation_mismatches(
    spark, messy_dir, tmp_path, capsys
):
    def run_cli(command, *args):
        cli.main(
            [command, "--warehouse", f"{tmp_path}/mart", "--initial", messy_dir, *args]
        )
        return capsys.readouterr().out.split()

    mismatched_days = run_cli("reconcile")
    run_cli("backfill", mismatched_days[0], mismatched_days[1])
    run_cli("backfill", mismatched_days[2], mismatched_days[-1])
    superseded = run_cli("compact")
    assert len(superseded) == 2 and all(Path(folder).exists() for folder in superseded)
    assert run_cli("reconcile") == []
    assert set(run_cli("export", f"{tmp_path}/export")) >= set(mismatched_days)
