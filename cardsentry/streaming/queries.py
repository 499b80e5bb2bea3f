"""Run the streaming jobs to completion on a table folder, with state in shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import (
    BLACKLIST,
    LANDING_FILES,
    SRC_TERMINALS,
    TRANSACTIONS,
    Table,
)
from cardsentry.session import new_scratch_folder
from cardsentry.sources.landing import unpack_files
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.alerts import (
    BlacklistRescreen,
    DocumentAlerts,
    ProbingAlerts,
    TravelAlerts,
)
from cardsentry.streaming.bursts import CardSessions, TerminalRejects
from cardsentry.streaming.job import StreamJob, backlog_batch_size, read_table_stream
from cardsentry.streaming.loads import TerminalLists, TransactionFiles

# Minimum batch size for processing a backlog. Batching limits the work lost to a failure.
FILES_PER_BATCH = 1000


def _drain_stream(
    spark: SparkSession,
    sf_dir: str,
    job_cls: type[StreamJob],
    table: Table,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    tables = TableFolder(spark, sf_dir)
    if files_per_batch and tables.holds(table):
        files_per_batch = backlog_batch_size(
            len(tables.read(table).inputFiles()), files_per_batch
        )
    stream_df = read_table_stream(tables, table, files_per_batch)
    return job_cls(Warehouse.scratch(spark, sf_dir)).drain(stream_df)


def stream_transactions_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and archive a landing folder's transaction files and return the new fact rows."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    job = TransactionFiles(warehouse, unpack_files(warehouse.read(LANDING_FILES)))
    job.start(job.backlog(FILES_PER_BATCH), availableNow=True).awaitTermination()
    job.archive(new_scratch_folder(spark))
    return job.result()


def stream_terminals_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the terminal history as daily snapshots arrive."""
    # A file limit could split a snapshot across batches, marking the missing terminals as deleted.
    return _drain_stream(
        spark, sf_dir, TerminalLists, SRC_TERMINALS, files_per_batch=None
    )


def stream_document_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise the expired-passport, blacklist and expired-account alerts as transactions arrive."""
    return _drain_stream(spark, sf_dir, DocumentAlerts, TRANSACTIONS)


def stream_impossible_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise impossible-travel alerts across micro-batches, handling late transactions."""
    return _drain_stream(spark, sf_dir, TravelAlerts, TRANSACTIONS)


def stream_amount_probing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise amount-probing alerts across micro-batches, handling late transactions."""
    return _drain_stream(spark, sf_dir, ProbingAlerts, TRANSACTIONS)


def stream_blacklist_rescreen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescreen stored transactions whenever passports are added to the blacklist."""
    return _drain_stream(spark, sf_dir, BlacklistRescreen, BLACKLIST)


def stream_terminal_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bursts of rejected transactions per terminal in 20-minute sliding windows."""
    return _drain_stream(spark, sf_dir, TerminalRejects, TRANSACTIONS)


def stream_card_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize incoming transactions by card and aggregate rejections and withdrawals."""
    return _drain_stream(spark, sf_dir, CardSessions, TRANSACTIONS)
