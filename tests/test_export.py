"""Test the report's Parquet export as an external consumer would read it."""

from datetime import date, timedelta

import duckdb
import pytest

from cardsentry import schemas
from cardsentry.fraud.export import StaleExportError, export_report
from cardsentry.sources.warehouse import Warehouse
from tests.support.builders import START, write_tree, read_tree
from tests.support.compare import assert_rows_equal

FIRST, SECOND = START.date(), date(2024, 2, 11)


def make_report_row(offset_days, passport=None, full_name=""):
    timestamp = START + timedelta(days=offset_days)
    return (timestamp, passport, full_name, " ", "1", timestamp.date())


def create_report_df(spark, rows):
    return spark.createDataFrame([(FIRST, *row) for row in rows], schemas.REPORT.ddl)


def read_with_duckdb(folder):
    return duckdb.connect().sql(f"FROM '{folder}/**/*.parquet'").fetchall()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_export_appends_only_missing_rows_even_after_killed_run(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "export")
    rows = [make_report_row(0), make_report_row(1), make_report_row(1)]
    warehouse.append(schemas.REPORT, create_report_df(spark, rows))
    assert export_report(warehouse, folder) == [FIRST, SECOND]
    files = read_tree(folder)

    # Simulate completed task output from a job that was killed before it committed.
    uncommitted_path = f"_temporary/0/task_0_m_0/report_dt={FIRST}/part-9.parquet"
    write_tree(
        folder,
        {uncommitted_path: next(v for k, v in files.items() if k.endswith(".parquet"))},
    )
    new_rows = [make_report_row(1), make_report_row(1, "", None)]
    warehouse.append(schemas.REPORT, create_report_df(spark, new_rows))
    assert export_report(warehouse, folder) == [SECOND]
    assert_rows_equal(read_with_duckdb(folder), rows + new_rows)
    updated_files = read_tree(folder)
    assert files.items() <= updated_files.items()
    assert all(
        name.startswith(f"report_dt={SECOND}/")
        for name in updated_files.keys() - files.keys()
    )

    assert export_report(warehouse, folder) == []
    assert read_tree(folder) == updated_files


def test_export_reports_stale_partitions_and_deletes_nothing(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "export")
    warehouse.append(
        schemas.REPORT,
        create_report_df(spark, [make_report_row(0), make_report_row(1)]),
    )
    export_report(warehouse, folder)
    files = read_tree(folder)
    warehouse.replace_days(
        schemas.REPORT,
        create_report_df(spark, [make_report_row(1, "", None)]),
        SECOND,
        SECOND,
    )
    with pytest.raises(StaleExportError) as exc_info:
        export_report(warehouse, folder)
    assert exc_info.value.folders == [f"{folder}/report_dt={SECOND}"]
    assert read_tree(folder) == files
