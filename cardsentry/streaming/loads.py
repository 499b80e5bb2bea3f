"""Streaming warehouse loads for incoming transaction files and daily terminal snapshots."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_seconds

from cardsentry.feeds import TRANSACTIONS_FEED
from cardsentry.feeds.transactions import (
    deduplicate_lines,
    filter_by_id_range,
    prefilter_by_ids,
)
from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.functions.versions import is_open
from cardsentry.history.dimensions import TERMINALS
from cardsentry.history.loading import Extract
from cardsentry.history.marks import advance_watermarks, read_watermark
from cardsentry.operators.joins import lookup, null_safe_anti_join, apply_bloom_filter
from cardsentry.schemas import TRANSACTIONS, Table
from cardsentry.session import cached, materialize
from cardsentry.sources.files import Folder
from cardsentry.sources.landing import FEED_NAMES, LandingFolder, filter_feed_files
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.job import (
    StreamJob,
    backlog_batch_size,
    build_file_stream_reader,
)


class TransactionFiles(StreamJob):
    """Appends transaction files from a landing folder to the fact table as they arrive.

    For duplicate IDs, the first line by file date, path and line number takes precedence, but files
    can arrive out of order. The job therefore logs the source line of each inserted row and
    replaces the row if an earlier line arrives later.
    """

    name = "transaction_files"
    lines = Table(
        "streamed_lines",
        TRANSACTIONS.types | {"file_path": "string", "line_no": "bigint"},
    )
    consumed = Table(
        "streamed_files",
        {"file_path": "string", "size_bytes": "bigint", "modified_s": "bigint"},
    )

    def __init__(
        self,
        warehouse: Warehouse,
        landing_folder: str,
        filesystem: FileSystem | None = None,
    ):
        super().__init__(warehouse)
        self.landing_folder = landing_folder
        self.filesystem = filesystem
        self.folder = Folder(warehouse.spark, landing_folder, filesystem)

    @property
    def appended_tables(self) -> list[Table]:
        return [TRANSACTIONS, TRANSACTIONS_FEED.quarantine, self.lines, self.consumed]

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the metadata of the folder's transaction files without reading their contents."""
        reader = (
            build_file_stream_reader(self.warehouse.spark, files_per_batch)
            .format("binaryFile")
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="*".join(FEED_NAMES[TRANSACTIONS_FEED.name]),
            )
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        return reader.load(self.landing_folder, schema=schema).select(
            self.folder.relative(col("path")).alias("file_path"),
            col("length").alias("size_bytes"),
            unix_seconds("modificationTime").alias("modified_s"),
        )

    def backlog(self, files_per_batch: int) -> DataFrame:
        """Like `arrivals`, but increase the batch size if the backlog needs too many batches."""
        pending_df = filter_feed_files(self.folder.listing()).where(
            col("feed") == TRANSACTIONS_FEED.name
        )
        return self.arrivals(backlog_batch_size(pending_df.count(), files_per_batch))

    def process(self, batch_df: DataFrame, token: str) -> None:
        files_df = materialize(
            filter_feed_files(
                null_safe_anti_join(batch_df, self.warehouse.read(self.consumed))
            )
        )
        self._load(LandingFolder(files_df, self.folder), token)

    def archive(self, archive_folder: str) -> int:
        """Move the transaction files to the archive. Only call this while the stream is stopped.

        Spark's file source skips empty files, hidden folders and files redelivered to the same
        path. Any skipped files with data are loaded first, so nothing is archived unprocessed.
        """
        landing = LandingFolder.open(
            self.warehouse.spark, self.landing_folder, self.filesystem
        )
        landing = landing.where(col("feed") == TRANSACTIONS_FEED.name)
        processed_df = self.warehouse.read(self.consumed)
        unprocessed_df = landing.files.where("size_bytes > 0").join(
            processed_df, processed_df.columns, "left_anti"
        )
        if not unprocessed_df.isEmpty():
            unprocessed_landing = replace(landing, files=unprocessed_df)
            self._load(unprocessed_landing, unprocessed_landing.fingerprint())
        return landing.archive(archive_folder)

    def result(self) -> DataFrame:
        """Return the fact table rows loaded by this job."""
        lines_df = self.warehouse.read(self.lines)
        fact_df = filter_by_id_range(self.warehouse.read(TRANSACTIONS), lines_df)
        return lookup(fact_df, lines_df, "transaction_id", "left_semi").drop(
            "confirmed_fraud"
        )

    def _load(self, landing: LandingFolder, token: str) -> None:
        parsed_df = TRANSACTIONS_FEED.read(landing)
        with cached(parsed_df):
            TRANSACTIONS_FEED.set_aside(self.warehouse, parsed_df)
            upserts_df = self.warehouse.append(
                self.lines, self._winning_lines(parsed_df), token
            )
        self._store(upserts_df, token)
        self.warehouse.append(self.consumed, landing.files, token)

    def _winning_lines(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid lines that have a new ID or precede the line logged for their ID."""
        valid_df = parsed_df.where("reason IS NULL")
        new_df = TRANSACTIONS_FEED.unseen(valid_df, self.warehouse.read(TRANSACTIONS))
        if not self.warehouse.holds(self.lines):
            return new_df
        logged_df = materialize(
            prefilter_by_ids(self.warehouse.read(self.lines), valid_df)
        )
        candidates_df = deduplicate_lines(
            apply_bloom_filter(valid_df, logged_df, "transaction_id")
        )
        matched_df = lookup(candidates_df, logged_df, "transaction_id", "left_semi")
        updates_df = null_safe_anti_join(
            deduplicate_lines(matched_df.unionByName(logged_df)), logged_df
        )
        return new_df.unionByName(updates_df).distinct()

    def _store(self, upserts_df: DataFrame, token: str) -> None:
        fact_df = self.warehouse.read(TRANSACTIONS)
        superseded_df = lookup(
            prefilter_by_ids(fact_df, upserts_df),
            upserts_df,
            "transaction_id",
            "left_semi",
        )
        start_date, end_date = superseded_df.agg(
            F.min("file_date"), F.max("file_date")
        ).first()
        if start_date is None:
            self.warehouse.append(TRANSACTIONS, upserts_df, token)
            return
        existing_df = fact_df.where(col("file_date").between(start_date, end_date))
        merged_df = null_safe_anti_join(
            existing_df, upserts_df, ["transaction_id"]
        ).union(TRANSACTIONS.conform(upserts_df))
        self.warehouse.replace_days(
            TRANSACTIONS, merged_df, start_date, end_date, token
        )


class TerminalLists(StreamJob):
    """Merges daily terminal snapshots into the history. They must arrive complete and in order.

    The watermark is the last applied snapshot's `create_dt`; snapshots at or before it are skipped.
    """

    name = "terminal_lists"

    def process(self, batch_df: DataFrame, token: str) -> None:
        watermark = read_watermark(self.warehouse, TERMINALS.mark)
        snapshots_df = materialize(
            batch_df.where(col("create_dt") > timestamp_ntz_lit(watermark))
        )
        snapshot_times = sorted(snapshots_df.agg(collect_set("create_dt")).first()[0])
        if not snapshot_times:
            return
        history_df = self.warehouse.read(TERMINALS.history)
        single_snapshot_dim = replace(TERMINALS, daily_lists=False)
        closed_dfs = []
        for snapshot_time in snapshot_times:
            # Closed versions never change, so only open versions are merged with the next snapshot.
            closed_dfs.append(history_df.where(~is_open()))
            snapshot_df = snapshots_df.where(
                col("create_dt") == timestamp_ntz_lit(snapshot_time)
            )
            extract = Extract.since(single_snapshot_dim, snapshot_df, datetime.min)
            history_df = extract.merged_into(history_df.where(is_open()), snapshot_time)
            if snapshot_time != snapshot_times[-1]:
                history_df = materialize(history_df)
        self.warehouse.replace(
            TERMINALS.history, reduce(DataFrame.union, closed_dfs, history_df), token
        )
        advance_watermarks(
            self.warehouse, {TERMINALS.mark: snapshots_df.select("create_dt")}
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(TERMINALS.history)
