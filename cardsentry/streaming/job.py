"""Utilities for reading, running and resuming streaming jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cardsentry.schemas import Table
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse

# By default, Spark silently skips new files whose modification time is more than a week older than
# the latest file seen, which would exclude moved and restored files.
_MAX_FILE_AGE = "3650000d"
MAX_BACKLOG_BATCHES = 4


def backlog_batch_size(num_pending_files: int, min_batch_size: int) -> int:
    """Return `min_batch_size`, increased if needed to fit the backlog in `MAX_BACKLOG_BATCHES`.

    Each batch scans the stored data, so a fixed batch size would make the total cost quadratic
    in the size of the backlog.
    """
    return max(min_batch_size, math.ceil(num_pending_files / MAX_BACKLOG_BATCHES))


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that reads each file once, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    tables: TableFolder, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stored table as a stream, processing each existing and future file once."""
    reader = build_file_stream_reader(tables.spark, files_per_batch).schema(table.ddl)
    # The file source only accepts a single-file table if its path is a glob pattern.
    return reader.parquet(f"{tables.folder}/{{{table.name}.parquet}}")


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to a warehouse exactly once.

    The checkpoint is stored in the warehouse. After a restart, Spark replays the unfinished batch
    with the same idempotency token, and the warehouse skips any writes that already completed.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def appended_tables(self) -> list[Table]:
        """The tables this job appends to. Small appends are compacted as the job runs."""
        return []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, so that the source can skip the rest."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, token: str) -> None:
        """Process one micro-batch and write its results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with the given trigger, e.g. `processingTime="1 minute"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, f"{query_id}-{batch_id}")
            for table in self.appended_tables:
                self.warehouse.merge_recent_appends(table)

        checkpoint_path = f"{self.warehouse.root}/_checkpoints/{self.name}"
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_path).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
