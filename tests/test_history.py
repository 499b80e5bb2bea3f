"""Tests for SCD2 history loads: change types, idempotency and recovery from interrupted loads."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from cardsentry import schemas
from cardsentry.defaults import AS_OF_TIME, RUN_TIME
from cardsentry.functions.versions import OPEN_END
from cardsentry.history import repair, sql
from cardsentry.history.audit import find_integrity_violations
from cardsentry.history.current import refresh_current_table
from cardsentry.history.dimensions import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from cardsentry.history.loading import load_history, store_history
from cardsentry.history.marks import (
    INITIAL_WATERMARK,
    EMPTY_LOAD_WATERMARK,
    read_watermark,
    read_watermarks,
)
from cardsentry.operators.scd2 import merge_history
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support.builders import write_tables
from tests.support.compare import assert_rows_equal, connect
from tests.support.messy import WATERMARK

OLD = datetime(2020, 1, 1)
CHANGE = datetime(2024, 3, 1)


def before(timestamp):
    return timestamp - timedelta(seconds=1)


def load(warehouse, dimension, run_time=RUN_TIME):
    return load_history(
        warehouse, dimension, warehouse.read(dimension.source), run_time
    )


def test_load_handles_each_change_type(spark, tmp_path):
    active_keys = ["changed", "nulled", "untracked", "at the mark", "gone"]
    tables = {
        schemas.LOAD_MARKS: [("BANK", "ACCOUNTS", WATERMARK)],
        schemas.ACCOUNTS_HIST: [
            (key, None, "a", OLD, OPEN_END, "N") for key in active_keys
        ]
        + [(key, None, "a", OLD, OPEN_END, "Y") for key in ("back", "long gone")],
        schemas.SRC_ACCOUNTS: [
            ("changed", None, "b", OLD, CHANGE),
            ("nulled", None, None, OLD, CHANGE),
            ("untracked", date(2030, 1, 1), "a", OLD, CHANGE),
            ("at the mark", None, "b", CHANGE, WATERMARK),
            ("back", None, "a", OLD, CHANGE),
            ("new", None, "c", CHANGE, None),
        ],
    }
    warehouse = Warehouse.scratch(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        load(warehouse, ACCOUNTS),
        [
            ("changed", None, "a", OLD, before(CHANGE), "N"),
            ("changed", None, "b", CHANGE, OPEN_END, "N"),
            ("nulled", None, "a", OLD, before(CHANGE), "N"),
            ("nulled", None, None, CHANGE, OPEN_END, "N"),
            ("untracked", None, "a", OLD, OPEN_END, "N"),
            ("at the mark", None, "a", OLD, OPEN_END, "N"),
            ("gone", None, "a", OLD, before(RUN_TIME), "N"),
            ("gone", None, "a", RUN_TIME, OPEN_END, "Y"),
            ("back", None, "a", OLD, before(CHANGE), "Y"),
            ("back", None, "a", CHANGE, OPEN_END, "N"),
            ("long gone", None, "a", OLD, OPEN_END, "Y"),
            ("new", None, "c", CHANGE, OPEN_END, "N"),
        ],
    )
    assert read_watermark(warehouse, ACCOUNTS.mark) == CHANGE


@pytest.mark.parametrize(
    "dimension",
    [CLIENTS, TERMINALS, replace(CARDS, key="card_num", tracked=("account",))],
    ids=["clients", "terminals", "cards by number"],
)
def test_load_interrupted_before_watermark_update_is_safe_to_rerun(
    spark, messy_dir, dimension
):
    warehouse = Warehouse.scratch(spark, messy_dir)
    previous_watermark = read_watermark(warehouse, dimension.mark)
    store_history(warehouse, dimension, warehouse.read(dimension.source), RUN_TIME)
    history_df = warehouse.read(dimension.history)
    assert read_watermark(warehouse, dimension.mark) == previous_watermark

    watermark_sql = (
        f"SELECT {sql.advanced_watermark_sql(dimension.name, dimension.source.name)}"
    )
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        assert_rows_equal(load(warehouse, dimension, run_time), history_df)
        assert_rows_equal(
            [(read_watermark(warehouse, dimension.mark),)],
            connect(messy_dir).sql(watermark_sql),
        )
    assert warehouse.read(dimension.staging).isEmpty()


def test_staged_key_deleted_from_source_is_not_duplicated(spark, tmp_path):
    tables = {
        schemas.CARDS_HIST: [("old", "account", OLD, OPEN_END, "N")],
        schemas.SRC_CARDS: [("new", "account", OLD, CHANGE)],
    }
    history_df, staged_df = map(
        TableFolder(spark, write_tables(tmp_path, tables)).read, tables
    )
    merged_df = merge_history(
        history_df, staged_df, staged_df.limit(0), "account", ["card_num"], RUN_TIME
    )
    expected = [("old", before(CHANGE)), ("new", OPEN_END)]
    assert_rows_equal(merged_df.select("card_num", "effective_to"), expected)


def test_empty_initial_load_writes_watermark(spark, empty_dir):
    warehouse = Warehouse.scratch(spark, empty_dir)
    load(warehouse, CARDS)
    assert read_watermarks(warehouse, [CARDS.mark, CLIENTS.mark]) == [
        EMPTY_LOAD_WATERMARK,
        INITIAL_WATERMARK,
    ]


def test_current_table_upsert_is_idempotent(spark, messy_dir):
    warehouse = Warehouse.scratch(spark, messy_dir)
    source_df = warehouse.read(ACCOUNTS.source)
    first_df, second_df = (
        refresh_current_table(warehouse, ACCOUNTS, source_df) for _ in range(2)
    )
    assert_rows_equal(second_df.drop("action"), first_df.drop("action"))
    assert_rows_equal(second_df.select("action").distinct(), [("kept",)])


def test_repair_removes_gaps_and_overlaps_and_is_idempotent(spark, messy_dir):
    warehouse = Warehouse.scratch(spark, messy_dir)
    assert not repair.repair_intervals(warehouse, CARDS).where("repaired").isEmpty()
    violations_df = find_integrity_violations(warehouse, [CARDS])
    assert violations_df.where(
        "repeated_rows + overlap_count + gap_count > 0"
    ).isEmpty()
    assert repair.repair_intervals(warehouse, CARDS).where("repaired").isEmpty()


def test_history_rebuilt_from_snapshots_has_no_integrity_violations(spark, messy_dir):
    warehouse = Warehouse.scratch(spark, messy_dir)
    snapshots_df = warehouse.read(TERMINALS.source)
    warehouse.replace(
        TERMINALS.history,
        repair.rebuild_history_from_snapshots(TERMINALS, snapshots_df),
    )
    assert find_integrity_violations(warehouse, [TERMINALS]).isEmpty()


def test_rollback_rewinds_only_its_own_watermark_and_never_advances_it(
    spark, messy_dir
):
    warehouse = Warehouse.scratch(spark, messy_dir)
    first_df, second_df = (
        repair.roll_back(warehouse, CLIENTS, AS_OF_TIME) for _ in range(2)
    )
    assert_rows_equal(second_df.drop("reopened"), first_df.drop("reopened"))
    repair.roll_back(warehouse, CLIENTS, RUN_TIME)
    assert read_watermarks(warehouse, [CLIENTS.mark, CARDS.mark]) == [
        AS_OF_TIME,
        WATERMARK,
    ]
