"""History jobs that read a directory of tables. All writes go to a shared scratch warehouse."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardsentry.defaults import AS_OF_TIME, RUN_TIME
from cardsentry.history import audit, repair, timelines
from cardsentry.history.current import refresh_current_table
from cardsentry.history.dimensions import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from cardsentry.history.loading import Extract, load_history
from cardsentry.history.marks import advance_watermarks, read_watermark, read_watermarks
from cardsentry.session import run_concurrently
from cardsentry.sources.tables import TableFolder, TableSource
from cardsentry.sources.warehouse import Warehouse


def _load(
    spark: SparkSession, sf_dir: str, dimension: Dimension, run_time: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, sf_dir)
    return load_history(
        warehouse, dimension, warehouse.read(dimension.source), run_time
    )


def _get_pending_extracts(tables: TableSource) -> list[Extract]:
    watermarks = read_watermarks(tables, [dimension.mark for dimension in DIMENSIONS])
    return [
        Extract.since(d, tables.read(d.source), watermark)
        for d, watermark in zip(DIMENSIONS, watermarks)
    ]


def accounts_history_load(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge changed, new and deleted accounts into their history, tracking the client."""
    return _load(spark, sf_dir, ACCOUNTS, run_time)


def cards_history_load(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge card changes into the card history, keyed by account and tracking the card number."""
    return _load(spark, sf_dir, CARDS, run_time)


def clients_history_load(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge changed, new and deleted clients into their history, tracking the passport number."""
    return _load(spark, sf_dir, CLIENTS, run_time)


def terminals_history_load(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the latest terminal snapshot into the history, tracking type, city and address."""
    return _load(spark, sf_dir, TERMINALS, run_time)


def clients_history_all_columns(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the client history tracking every attribute, so phone and name changes are captured."""
    return _load(spark, sf_dir, replace(CLIENTS, tracked=CLIENTS.attributes), run_time)


def cards_history_by_card(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the card history keyed by card number, so an account can have multiple current cards."""
    return _load(
        spark, sf_dir, replace(CARDS, key="card_num", tracked=("account",)), run_time
    )


def terminals_history_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and overwrite the terminal history from all daily snapshots."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    rebuilt_df = repair.rebuild_history_from_snapshots(
        TERMINALS, warehouse.read(TERMINALS.source)
    )
    return warehouse.replace(TERMINALS.history, rebuilt_df)


def accounts_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes to the current-state accounts table."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    return refresh_current_table(warehouse, ACCOUNTS, warehouse.read(ACCOUNTS.source))


def extract_source_tables(
    spark: SparkSession, sf_dir: str, bank_source: TableSource | None = None
) -> DataFrame:
    """Stage the changes and keys of the bank's three tables and return row counts per key.

    `bank_source` may be a `Database`; if omitted, the tables are read from `sf_dir`.
    """
    warehouse = Warehouse.scratch(spark, sf_dir)

    def stage_dimension(dimension: Dimension) -> DataFrame:
        source_df = (bank_source or warehouse).read(dimension.source)
        return Extract.stage(warehouse, dimension, source_df).summary()

    return reduce(
        DataFrame.union, run_concurrently(spark, stage_dimension, BANK_DIMENSIONS)
    )


def stage_changed_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage clients changed since the watermark, filling null update times and passport expiries."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    changes_df = CLIENTS.changes(
        warehouse.read(CLIENTS.source), read_watermark(warehouse, CLIENTS.mark)
    )
    return warehouse.replace(CLIENTS.staging, changes_df)


def classify_dimension_changes(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the four history loads and return the action for each staged or deleted key."""
    tables = TableFolder(spark, sf_dir)
    preview_dfs = (
        extract.preview(tables.read(extract.dimension.history), run_time)
        for extract in _get_pending_extracts(tables)
    )
    return reduce(DataFrame.union, preview_dfs)


def advance_load_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance each dimension's watermark to its latest source change and return all watermarks."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    extracts = _get_pending_extracts(warehouse)
    return advance_watermarks(
        warehouse, {e.dimension.mark: e.change_times for e in extracts}
    )


def deleted_source_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find history keys missing from their source and report whether each deletion is recorded."""
    tables = TableFolder(spark, sf_dir)
    deleted_dfs = (
        audit.find_deleted_keys(d, tables.read(d.source), tables.read(d.history))
        for d in DIMENSIONS
    )
    return reduce(DataFrame.union, deleted_dfs)


def source_history_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find source/history mismatches in accounts and clients that incremental loads will skip."""
    tables = TableFolder(spark, sf_dir)
    dimensions = (ACCOUNTS, CLIENTS)
    drift_dfs = (
        audit.detect_drift(d, tables.read(d.source), tables.read(d.history), watermark)
        for d, watermark in zip(
            dimensions, read_watermarks(tables, [d.mark for d in dimensions])
        )
    )
    return reduce(DataFrame.union, drift_dfs)


def history_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys with SCD2 integrity violations in the four histories, with counts by type."""
    return audit.find_integrity_violations(TableFolder(spark, sf_dir), DIMENSIONS)


def broken_dimension_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find current cards with no current account, and current accounts with no current client."""
    tables = TableFolder(spark, sf_dir)
    orphaned_cards_df = audit.find_broken_references(
        tables, replace(CARDS, key="card_num"), "account", ACCOUNTS
    )
    return orphaned_cards_df.union(
        audit.find_broken_references(tables, ACCOUNTS, "client", CLIENTS)
    )


def terminal_list_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each daily terminal snapshot with the previous one to detect incomplete snapshots."""
    return audit.compute_snapshot_turnover(
        TERMINALS, TableFolder(spark, sf_dir).read(TERMINALS.source)
    )


def history_interval_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the card history so that each account's versions have no gaps or overlaps."""
    return repair.repair_intervals(Warehouse.scratch(spark, sf_dir), CARDS)


def history_rollback(
    spark: SparkSession, sf_dir: str, as_of_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Roll back the client history and its watermark to `as_of_time` to undo bad loads."""
    return repair.roll_back(Warehouse.scratch(spark, sf_dir), CLIENTS, as_of_time)


def history_snapshot_as_of(
    spark: SparkSession, sf_dir: str, as_of_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Return each card's account, client and passport at `as_of_time`."""
    return timelines.get_cards_as_of(TableFolder(spark, sf_dir), as_of_time)


def card_ownership_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contiguous periods in which each card had the same client and passport."""
    return timelines.build_ownership_periods(TableFolder(spark, sf_dir))


def client_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the client history as a column-level change log."""
    return timelines.build_change_log(
        CLIENTS, TableFolder(spark, sf_dir).read(CLIENTS.history)
    )
