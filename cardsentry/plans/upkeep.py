"""Compact tables and reclaim storage after nightly runs, without losing or changing any rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from cardsentry.feeds import FEEDS, FEED_TABLES
from cardsentry.history.dimensions import DIMENSIONS
from cardsentry.operators.copies import count_copies
from cardsentry.operators.joins import apply_bloom_filter
from cardsentry.schemas import ALERTS, LOAD_MARKS, REPORT, TRANSACTIONS, Table
from cardsentry.session import materialize, run_concurrently
from cardsentry.sources.warehouse import Warehouse

MAIN_TABLES = (
    *FEED_TABLES,
    *(d.history for d in DIMENSIONS),
    LOAD_MARKS,
    ALERTS,
    REPORT,
)
ALL_TABLES = (
    *MAIN_TABLES,
    *(
        table
        for dimension in DIMENSIONS
        for table in (dimension.staging, dimension.key_snapshot)
    ),
    *(feed.quarantine for feed in FEEDS),
)


def compact_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compact every table of the nightly job and delete the superseded folders.

    Run it while no other job uses the warehouse. A folder is superseded only once its replacement
    is fully written, so all rows stay readable after an interruption. Only folders written by this
    `warehouse` instance are deleted; `find_superseded_folders` lists those from earlier runs.

    Returns each main table's row counts after compaction, and its file count and size in bytes
    before and after. Seed data read in place is included in row counts but not in file metrics.
    """
    before_df = materialize(_measure_storage(warehouse, "before"))

    def compact_table(table: Table) -> None:
        warehouse.merge_writes(table)
        warehouse.free(table)

    run_concurrently(warehouse.spark, compact_table, ALL_TABLES)
    storage_df = before_df.join(
        _measure_storage(warehouse, "after"), "table_name", "full"
    )
    counts_df = reduce(
        DataFrame.union, (_row_counts(warehouse, table) for table in MAIN_TABLES)
    )
    metrics = ["files_before", "files_after", "bytes_before", "bytes_after"]
    return counts_df.join(
        storage_df.select("table_name", *metrics), "table_name", "left"
    ).fillna(0)


def find_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the superseded folders of all nightly job tables, regardless of age."""
    return [folder for table in ALL_TABLES for folder in warehouse.superseded(table)]


def _measure_storage(warehouse: Warehouse, suffix: str) -> DataFrame:
    file_dfs = (
        warehouse.data_files(t).withColumn("table_name", lit(t.name))
        for t in MAIN_TABLES
    )
    by_table = reduce(DataFrame.union, file_dfs).groupBy("table_name")
    return by_table.agg(
        count("*").alias(f"files_{suffix}"), F.sum("length").alias(f"bytes_{suffix}")
    )


def _row_counts(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count total and distinct rows, ignoring `run_date` when comparing report rows."""
    df = candidates_df = warehouse.read(table).drop("run_date")
    if table == TRANSACTIONS:
        # Only the few rows with repeated IDs can be duplicates, so avoid shuffling the rest.
        id_hash = xxhash64("transaction_id").alias("_identity")
        duplicate_ids_df = df.groupBy(id_hash).count().where("count > 1")
        candidates_df = apply_bloom_filter(
            df.select("*", id_hash), duplicate_ids_df, "_identity"
        )
    duplicate_count = count_copies(candidates_df).agg(F.sum(col("copies") - 1)).scalar()
    return df.agg(count("*").alias("row_count")).select(
        lit(table.name).alias("table_name"),
        "row_count",
        (col("row_count") - coalesce(duplicate_count, lit(0))).alias("distinct_rows"),
    )
