"""Audit branch file deliveries with pre-load completeness checks and per-file load results."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
)

from cardsentry.feeds import FEEDS, TERMINALS_FEED, TRANSACTIONS_FEED
from cardsentry.schemas import Table
from cardsentry.session import cached, run_concurrently
from cardsentry.sources.files import Folder
from cardsentry.sources.landing import Landing
from cardsentry.sources.warehouse import Warehouse

INGESTION_AUDIT = Table(
    "latest_receipts",
    {
        "file_path": "string",
        "feed": "string",
        "status": "string",
        "valid_rows": "bigint",
        "rejected_rows": "bigint",
    },
)


def ingest(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load all three feeds, parsing each file once; write and return one audit record per file.

    The status is either `loaded` or the reason the whole file was quarantined. Valid rows are
    counted before duplicates and previously loaded rows are dropped.
    """
    parsed_dfs = {feed: feed.read(landing) for feed in FEEDS}
    with cached(*parsed_dfs.values()):
        run_concurrently(
            warehouse.spark, lambda feed: feed.store(warehouse, parsed_dfs[feed]), FEEDS
        )
        validation_dfs = (
            df.select("file_path", "line_no", "reason") for df in parsed_dfs.values()
        )
        return warehouse.replace(
            INGESTION_AUDIT,
            _build_ingestion_audit(landing, reduce(DataFrame.union, validation_dfs)),
        )


def _build_ingestion_audit(landing: Landing, validation_df: DataFrame) -> DataFrame:
    counts_df = validation_df.groupBy("file_path").agg(
        expr("max(reason) FILTER (WHERE line_no IS NULL) AS status"),
        expr("count_if(reason IS NULL) AS valid_rows"),
        expr("count_if(reason IS NOT NULL AND line_no IS NOT NULL) AS rejected_rows"),
    )
    audit_df = landing.files.select("file_path", "feed").join(
        counts_df, "file_path", "left"
    )
    return audit_df.fillna({"status": "loaded", "valid_rows": 0, "rejected_rows": 0})


def check_feed_completeness(
    landing: Landing, first_day: date, last_day: date
) -> DataFrame:
    """Return the delivery status (`missing`, `ok` or `repeated`) per branch, daily feed and day.

    A branch is a top-level folder with any feed file. Empty and corrupt files count as delivered.
    """
    files_df = landing.files.withColumn(
        "branch", regexp_extract("file_path", r"\A([^/]*)/", 1)
    )
    expected_df = (
        files_df.select("branch")
        .distinct()
        .withColumn("feed", explode(lit([TRANSACTIONS_FEED.name, TERMINALS_FEED.name])))
        .withColumn("file_date", explode(sequence(lit(first_day), lit(last_day))))
    )
    delivered_df = files_df.groupBy(*expected_df.columns).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )
    status = expr(
        "CASE files WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END"
    )
    return (
        expected_df.join(delivered_df, expected_df.columns, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def build_file_manifest(folders: dict[str, Folder]) -> DataFrame:
    """List every file in `folders` with its size and SHA-256 checksum for integrity checks."""
    manifest_dfs = (
        folder.digests(folder.listing()).select(
            lit(name).alias("location"),
            col("file_path").alias("path"),
            "size_bytes",
            "sha256",
        )
        for name, folder in folders.items()
    )
    return reduce(DataFrame.union, manifest_dfs)
