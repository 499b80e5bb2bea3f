"""Run the feed jobs against a folder of tables, writing any output to shared scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsentry.feeds import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    deliveries,
    upkeep,
)
from cardsentry.feeds.feed import Feed
from cardsentry.feeds.transactions import find_conflicting_lines
from cardsentry.schemas import BLACKLIST, CLIENTS_HIST, LANDING_FILES, TRANSACTIONS
from cardsentry.session import materialize, run_concurrently, new_scratch_folder
from cardsentry.sources.files import Folder
from cardsentry.sources.landing import LandingFolder, LandingTable, unpack_files
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse


def _read_landing_table(spark: SparkSession, sf_dir: str) -> LandingTable:
    return LandingTable.of(TableFolder(spark, sf_dir).read(LANDING_FILES))


def _load_feed_rejects(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark, sf_dir)
    feed.set_aside(warehouse, feed.read(_read_landing_table(spark, sf_dir)))
    return warehouse.read(feed.quarantine)


def discover_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively list the files of all three feeds, with the date parsed from each file name."""
    return _read_landing_table(spark, sf_dir).files.select(
        "file_path", "feed", "file_date", "size_bytes"
    )


def feed_completeness(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 2, 29),
    last_day: date = date(2024, 3, 2),
) -> DataFrame:
    """Check that each branch delivered exactly one transaction and one terminal file per day."""
    return deliveries.check_feed_completeness(
        _read_landing_table(spark, sf_dir), first_day, last_day
    )


def load_transactions_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new transactions from the landing files to the fact table and return them."""
    appended_df = TRANSACTIONS_FEED.load(
        Warehouse.scratch(spark, sf_dir), _read_landing_table(spark, sf_dir)
    )
    return appended_df.drop("confirmed_fraud")


def load_terminals_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append terminal workbook rows, dated by file name, to the snapshot table and return them."""
    return TERMINALS_FEED.load(
        Warehouse.scratch(spark, sf_dir), _read_landing_table(spark, sf_dir)
    )


def load_blacklist_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new workbook entries to the blacklist and return them."""
    return BLACKLIST_FEED.load(
        Warehouse.scratch(spark, sf_dir), _read_landing_table(spark, sf_dir)
    )


def transactions_feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed transaction lines and return them with source location and reason."""
    return _load_feed_rejects(spark, sf_dir, TRANSACTIONS_FEED).where(
        "line_no IS NOT NULL"
    )


def workbook_feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid terminal and blacklist workbooks and rows; return them with reasons."""

    def load_rejects(feed: Feed) -> DataFrame:
        return _load_feed_rejects(spark, sf_dir, feed).select(
            lit(feed.name).alias("feed"), "*"
        )

    terminal_rejects_df, blacklist_rejects_df = run_concurrently(
        spark, load_rejects, [TERMINALS_FEED, BLACKLIST_FEED]
    )
    return terminal_rejects_df.union(blacklist_rejects_df)


def conflicting_transaction_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conflicting fields of incoming lines that a load would drop as duplicates."""
    parsed_df = materialize(TRANSACTIONS_FEED.read(_read_landing_table(spark, sf_dir)))
    return find_conflicting_lines(
        parsed_df, TableFolder(spark, sf_dir).read(TRANSACTIONS)
    )


def ingest_landing_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all three feeds and return one audit record per file."""
    return deliveries.ingest(
        Warehouse.scratch(spark, sf_dir), _read_landing_table(spark, sf_dir)
    )


def archive_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the feed files from a landing folder to an archive and return a manifest of both."""
    landing_dir = unpack_files(TableFolder(spark, sf_dir).read(LANDING_FILES))
    archive_dir = new_scratch_folder(spark)
    LandingFolder.open(spark, landing_dir).archive(archive_dir)
    return deliveries.build_file_manifest(
        {"landing": Folder(spark, landing_dir), "archive": Folder(spark, archive_dir)}
    )


def deduplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the deduplicated transactions, partitioned by transaction day."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    deduplicated_df = upkeep.drop_duplicate_transactions(warehouse.read(TRANSACTIONS))
    return warehouse.replace(upkeep.DISTINCT_TRANSACTIONS, deduplicated_df)


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return control totals by file date and days late, to size the rules' lookback window."""
    return upkeep.summarize_late_arrivals(TableFolder(spark, sf_dir).read(TRANSACTIONS))


def consolidate_blacklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per blacklisted passport, with entry statistics and its holder count."""
    tables = TableFolder(spark, sf_dir)
    return upkeep.build_consolidated_blacklist(
        tables.read(BLACKLIST), tables.read(CLIENTS_HIST)
    )
