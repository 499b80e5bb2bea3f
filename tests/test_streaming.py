"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import os
import time
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cardsentry import schemas
from cardsentry.feeds import TRANSACTIONS_FEED
from cardsentry.history.dimensions import TERMINALS
from cardsentry.history.marks import read_watermark
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming import alerts, bursts, queries, sql
from cardsentry.streaming.job import read_table_stream
from cardsentry.streaming.keyed import change_log_table
from cardsentry.streaming.loads import TerminalLists, TransactionFiles
from tests.support import plain_runs
from tests.support.builders import (
    HEADER,
    holders,
    write_tree,
    make_transaction,
    read_tree,
    write_rows,
    write_tables,
)
from tests.support.compare import assert_rows_equal, connect


def backdate(path, days):
    os.utime(path, (time.time() - days * 86400,) * 2)


class FileStreamSource:
    """A test source that appends one file at a time and streams one file per micro-batch.

    To simulate restored files, each file's modification time is 30 days before the previous one's.
    """

    def __init__(self, spark, folder, table):
        self.tables = TableFolder(spark, str(folder / "arrivals"))
        self.table = table
        self.count = 0

    def add(self, rows):
        self.count += 1
        path = f"{self.tables.path(self.table)}/{self.count}.parquet"
        write_rows(path, self.table, rows)
        backdate(path, 30 * self.count)
        return self.stream()

    def stream(self):
        return read_table_stream(self.tables, self.table, files_per_batch=1)


def crash_after_writing(monkeypatch, table, run_stream):
    """Call `run_stream` and fail it after `table` is written but before Spark commits the batch."""
    original_write = Warehouse._write

    def write_then_fail(warehouse, target_table, *args):
        result = original_write(warehouse, target_table, *args)
        if target_table.name == table.name:
            raise RuntimeError("lights out")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lights out"
    ):
        patch.setattr(Warehouse, "_write", write_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (alerts.DocumentAlerts, schemas.TRANSACTIONS, sql.STREAM_DOCUMENT_ALERTS),
        (alerts.TravelAlerts, schemas.TRANSACTIONS, sql.STREAM_IMPOSSIBLE_TRAVEL),
        (alerts.ProbingAlerts, schemas.TRANSACTIONS, sql.STREAM_AMOUNT_PROBING),
        (alerts.BlacklistRescreen, schemas.BLACKLIST, sql.STREAM_BLACKLIST_RESCREEN),
        (bursts.TerminalRejects, schemas.TRANSACTIONS, sql.STREAM_TERMINAL_REJECTS),
        (bursts.CardSessions, schemas.TRANSACTIONS, sql.STREAM_CARD_SESSIONS),
    ],
    ids=["documents", "travel", "probing", "blacklist", "rejects", "sessions"],
)
def test_stream_matches_batch_with_out_of_order_rows_and_a_crash(
    spark, messy_dir, tmp_path, monkeypatch, job, table, statement
):
    connection = connect(messy_dir)
    rows = connection.table(table.name).fetchall()
    Random(1).shuffle(rows)
    midpoint = len(rows) // 2
    tail_start = len(rows) * 9 // 10
    warehouse = Warehouse.scratch(spark, messy_dir)
    source = FileStreamSource(spark, tmp_path, table)

    job(warehouse).drain(source.add(rows[:midpoint]))
    stream = source.add(rows[midpoint:tail_start])
    crash_after_writing(monkeypatch, job.table, lambda: job(warehouse).drain(stream))
    result = job(warehouse).drain(source.add(rows[tail_start:] + rows[:3]))
    assert_rows_equal(result, connection.sql(statement))


def test_late_rows_emit_and_retract_probing_alerts(spark, tmp_path):
    month_s = 30 * 86400
    job = alerts.ProbingAlerts(
        Warehouse.scratch(spark, write_tables(tmp_path, holders(["card"])))
    )
    source = FileStreamSource(spark, tmp_path, schemas.TRANSACTIONS)
    rejects = [
        make_transaction(f"try {n}", 600 * n - 5, 50 - n, result="REJECT")
        for n in range(3)
    ]
    for batch, expected in [
        ([*rejects, make_transaction("much later", 3 * month_s, 99)], []),
        ([make_transaction("cash", 2 * month_s, 1)], [("cash",)]),
        (rejects[2:], [("cash",)]),
        ([make_transaction("between", month_s, 1, kind="DEPOSIT")], []),
    ]:
        assert_rows_equal(
            job.drain(source.add(batch)).select("transaction_id"), expected
        )


@pytest.mark.parametrize(
    ("job", "results"),
    [
        (alerts.TravelAlerts, 1),
        (alerts.ProbingAlerts, 1),
        (bursts.TerminalRejects, 2),
        (bursts.CardSessions, 1),
    ],
)
def test_streams_handle_the_minimum_timestamp(spark, tmp_path, job, results):
    job = job(Warehouse.scratch(spark, write_tables(tmp_path, holders(["card"]))))
    source = FileStreamSource(spark, tmp_path, schemas.TRANSACTIONS)
    rows = [make_transaction(str(n), 0, 50 - n, result="REJECT") for n in range(3)]
    rows = [
        (row[0], datetime.min, *row[2:])
        for row in [*rows, make_transaction("3", 0, 1, at="south")]
    ]
    source.add(rows[3:])
    assert job.drain(source.add(rows[:3])).count() == results


def test_late_row_writes_only_changed_results(spark, empty_dir, tmp_path):
    job = bursts.CardSessions(Warehouse.scratch(spark, empty_dir))
    source = FileStreamSource(spark, tmp_path, schemas.TRANSACTIONS)
    rows = [
        make_transaction(f"{card}{day}", day * 86400, card=card)
        for card in "ab"
        for day in range(9)
    ]
    job.drain(source.add(rows))
    before = job.warehouse.read(change_log_table(job.table))

    assert (
        job.drain(source.add([make_transaction("late", 86400 + 5, card="a")])).count()
        == 18
    )
    after = job.warehouse.read(change_log_table(job.table))
    assert set(before.inputFiles()) < set(after.inputFiles())
    changes = after.exceptAll(before).select(
        "card_num", "end_day", "operations", "gain"
    )
    assert_rows_equal(
        changes, [("a", date(2024, 2, 11), 1, -1), ("a", date(2024, 2, 11), 2, 1)]
    )


def test_running_stream_compacts_small_files(spark, tmp_path):
    folder = write_tables(tmp_path, holders(["card"], account_end=date(2020, 1, 1)))
    job = alerts.DocumentAlerts(Warehouse.scratch(spark, folder))
    source = FileStreamSource(spark, tmp_path, schemas.TRANSACTIONS)
    for n in range(9):
        source.add([make_transaction(str(n), n)])
    result = job.drain(source.stream())
    assert (result.count(), len(result.inputFiles())) == (9, 2)


def test_terminal_snapshots_apply_once_across_batches(
    spark, messy_dir, tmp_path, monkeypatch
):
    connection = connect(messy_dir)
    rows = connection.table("src_terminals").fetchall()
    job = TerminalLists(Warehouse.scratch(spark, messy_dir))
    source = FileStreamSource(spark, tmp_path, schemas.SRC_TERMINALS)

    stream = source.add([row for row in rows if row[4].day < 26])
    crash_after_writing(monkeypatch, TERMINALS.history, lambda: job.drain(stream))
    result = job.drain(source.add([row for row in rows if row[4].day >= 25]))
    assert_rows_equal(result, plain_runs.merge_terminal_snapshots(connection))
    assert read_watermark(job.warehouse, TERMINALS.mark) == max(row[4] for row in rows)


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_terminal_snapshots_merge_in_a_single_batch(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = plain_runs.merge_terminal_snapshots(connect(folder))
    assert_rows_equal(queries.stream_terminals_history(spark, folder), expected)


def test_dedup_keeps_the_earliest_record_when_its_file_arrives_late(
    spark, tmp_path, monkeypatch
):
    def write_landing_file(path, **amounts):
        lines = [
            f"{txn_id};2024-03-01 10:00:00;{amount};;;;"
            for txn_id, amount in amounts.items()
        ]
        return write_tree(
            tmp_path / "landing", {path: "\n".join([HEADER, *lines]).encode()}
        )

    existing_row = make_transaction("old", 0)
    folder = write_tables(tmp_path / "tables", {schemas.TRANSACTIONS: [existing_row]})
    warehouse = Warehouse.scratch(spark, folder)
    archive_dir = str(tmp_path / "archive")
    landing_dir = write_landing_file(
        "b/transactions_02032024.txt", old=1, x=1, y=1, bad="?"
    )
    job = TransactionFiles(warehouse, landing_dir)
    crash_after_writing(
        monkeypatch, schemas.TRANSACTIONS, lambda: job.drain(job.arrivals())
    )
    write_landing_file("a b/transactions_01032024.txt", old=2, x=2, z=2)
    backdate(f"{landing_dir}/a b/transactions_01032024.txt", 30)
    assert job.drain(job.arrivals(files_per_batch=1)).count() == 3
    assert job.archive(archive_dir) == 2

    write_landing_file("b/transactions_02032024.txt", x=3, resent=3)
    job.drain(job.arrivals())
    assert job.archive(archive_dir) == 1

    march_1 = date(2024, 3, 1)
    march_2 = date(2024, 3, 2)
    inserted = [
        ("x", 2, march_1),
        ("y", 1, march_2),
        ("z", 2, march_1),
        ("resent", 3, march_2),
    ]
    columns = ["transaction_id", "amount", "file_date"]
    assert_rows_equal(job.result().select(columns), inserted)
    fact_df = warehouse.read(schemas.TRANSACTIONS)
    assert_rows_equal(
        fact_df.select(columns), [*inserted, ("old", Decimal(100), existing_row[7])]
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS_FEED.quarantine).select("line_no"), [(5,)]
    )
    assert (len(read_tree(job.landing_folder)), len(read_tree(archive_dir))) == (0, 3)
