"""Test feed ingestion from a landing table and a landing folder against the reference parsers.

All files are synthetic, including the deliberately corrupted ones.
"""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cardsentry.feeds import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    queries,
)
from cardsentry.feeds.deliveries import ingest
from cardsentry.schemas import LANDING_FILES
from cardsentry.sources.files import Folder
from cardsentry.sources.landing import LandingFolder, LandingTable, unpack_files
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support.builders import write_tree, read_tree
from tests.support.compare import assert_rows_equal, to_multiset, connect
from tests.support.plain_feeds import read_feed_files, get_new_rows


def expected_load_log_rows(files):
    return [
        (f.path, f.feed, f.status, len(f.valid), len(f.rows) - len(f.valid))
        for f in files
    ]


@pytest.mark.parametrize("data", ["messy_dir", "medium_dir", "empty_dir"])
def test_workbook_feeds_and_load_log_match_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    connection = connect(folder)
    files = read_feed_files(connection)
    for feed, load in [
        (TERMINALS_FEED, queries.load_terminals_feed),
        (BLACKLIST_FEED, queries.load_blacklist_feed),
    ]:
        existing_rows = connection.table(feed.table.name).fetchall()
        assert_rows_equal(
            load(spark, folder), get_new_rows(files, feed.name, existing_rows)
        )
    assert_rows_equal(
        queries.ingest_landing_folder(spark, folder), expected_load_log_rows(files)
    )


def test_workbook_rejects_include_location_and_reason(spark, messy_dir):
    rejects_df = queries.workbook_feed_rejects(spark, messy_dir)
    blacklist_source = ("blacklist", "a/passport_blacklist_01032024.xlsx")
    assert_rows_equal(
        rejects_df.drop("line"),
        [
            *((*blacklist_source, row_no, "bad_date") for row_no in (5, 6, 7, 8, 10)),
            (*blacklist_source, 9, "missing_passport"),
            ("terminals", "a/terminals_01032024.xlsx", 6, "missing_id"),
            ("terminals", "b/terminals_01032024.xlsx", 6, "missing_id"),
            ("terminals", "b/terminals_02032024.xlsx", None, "unreadable"),
            ("terminals", "c/terminals_02032024.xlsx", None, "unreadable"),
            ("terminals", "c/terminals_29022024.xlsx", None, "unreadable"),
            ("terminals", "c/terminals_final.xlsx", None, "undated"),
        ],
    )
    assert rejects_df.where("line_no = 9").first().line == '["2024-03-01",null]'


def test_folder_ingestion_is_idempotent(spark, messy_dir):
    warehouse = Warehouse.scratch(spark, messy_dir)
    connection = connect(messy_dir)
    landing = LandingFolder.open(spark, unpack_files(warehouse.read(LANDING_FILES)))
    files = read_feed_files(connection)
    for _ in range(2):
        assert_rows_equal(ingest(warehouse, landing), expected_load_log_rows(files))

    for feed in FEEDS:
        existing_rows = connection.table(feed.table.name).fetchall()
        assert_rows_equal(
            warehouse.read(feed.table),
            existing_rows + get_new_rows(files, feed.name, existing_rows),
        )
        feed_files = [file for file in files if file.feed == feed.name]
        expected_rejects = [
            (file.path,) for file in feed_files for row in file.rows if not row
        ]
        expected_rejects += [
            (file.path,) for file in feed_files if file.status != "loaded"
        ]
        assert_rows_equal(
            warehouse.read(feed.quarantine).select("file_path"), expected_rejects
        )


def test_lines_are_decoded_parsed_and_numbered(spark, tmp_path):
    content = (
        b"\n1;2024-03-01 10:00:00;62453,9;ca\xffrd;;\xe2\x82; T \r\n\r\n"
        b"2;2024-03-01 10:00:00;12.50;;;;\n3;2024-03-01 1"
    )
    folder = write_tree(tmp_path / "landing", {"transactions_01032024.txt": content})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    appended_df = TRANSACTIONS_FEED.load(warehouse, LandingFolder.open(spark, folder))

    values = (Decimal("62453.90"), "ca\ufffdrd", None, "\ufffd", " T ")
    assert_rows_equal(
        appended_df, [("1", datetime(2024, 3, 1, 10), *values, date(2024, 3, 1), None)]
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS_FEED.quarantine).drop("file_path"),
        [
            (4, "bad_amount", "2;2024-03-01 10:00:00;12.50;;;;"),
            (5, "field_count", "3;2024-03-01 1"),
        ],
    )


@pytest.mark.parametrize("block_bytes", [7, 53, 1000])
def test_numbered_lines_are_independent_of_block_size(spark, messy_dir, block_bytes):
    files_df = TableFolder(spark, messy_dir).read(LANDING_FILES)
    folder = replace(
        LandingFolder.open(spark, unpack_files(files_df)), block_bytes=block_bytes
    )
    expected_df = LandingTable.of(files_df).where("feed = 'transactions'").lines()
    assert to_multiset(expected_df)
    assert_rows_equal(folder.where("feed = 'transactions'").lines(), expected_df)


def test_archiving_can_be_resumed_and_overwrites_nothing(spark, tmp_path):
    files = {"a/terminals_1.xlsx": b"1", "b/terminals_1.xlsx": b"", "b/keep.tmp": b"3"}
    folder = write_tree(tmp_path / "landing", files)
    archive = write_tree(tmp_path / "archive", {"a/terminals_1.xlsx.backup": b"older"})
    landing = LandingFolder.open(spark, folder)
    write_tree(folder, {"a/transactions_late.txt": b"4"})

    assert landing.where("file_path LIKE 'a/%'").archive(archive) == 1
    assert landing.archive(archive) == 1
    assert landing.archive(archive) == 0
    assert read_tree(folder) == {"b/keep.tmp": b"3", "a/transactions_late.txt": b"4"}
    assert read_tree(archive) == {
        "a/terminals_1.xlsx.backup": b"older",
        "a/terminals_1.xlsx.2.backup": b"1",
        "b/terminals_1.xlsx.backup": b"",
    }
    with pytest.raises(ValueError, match="outside the landing folder"):
        landing.archive(f"{folder}/archive")


def test_folder_write_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.sql("SELECT 'a/../../escaped' AS file_path, X'00' AS content")
    with pytest.raises(Exception, match="not a plain relative path"):
        Folder(spark, str(tmp_path / "landing")).write(traversal_df)
    assert not Path(tmp_path, "escaped").exists()
