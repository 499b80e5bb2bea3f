"""Nightly job that builds the fraud report from landing files and bank tables.

Every step is atomic and idempotent, watermarks advance only after their data is written, and
landing files are archived last. To recover from a failure, rerun the job.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyarrow.fs import FileSystem
from pyspark.sql.functions import coalesce, collect_set, lit

from cardsentry.feeds import FEEDS, FEED_TABLES
from cardsentry.feeds.feed import Feed
from cardsentry.fraud.owners import Versions
from cardsentry.fraud.report import REPORT_WATERMARK, append_new_alerts
from cardsentry.fraud.screening import RuleEngine
from cardsentry.history.dimensions import DIMENSIONS, Dimension
from cardsentry.history.loading import Extract, store_history
from cardsentry.history.marks import advance_watermarks
from cardsentry.schemas import ALERTS, LOAD_MARKS, REPORT, Table
from cardsentry.session import run_concurrently
from cardsentry.sources.landing import Landing, LandingFolder
from cardsentry.sources.tables import TableSource
from cardsentry.sources.warehouse import Warehouse

RUN_TIME_OF_DAY = time(23, 57)


def log_progress(table: Table) -> None:
    """Log that `table` has been written."""
    logging.getLogger(__name__).info("stored %s", table.name)


@dataclass(frozen=True)
class NightlyJob:
    """Loads `warehouse` from landing files and from the accounts, cards and clients in `bank`.

    `dimensions` configures the history tables, and `versions` selects the row versions the rules
    use. Feeds are loaded first, then histories, each on `threads` concurrent threads. `on_stored`
    is called after each table is written. Set `filesystem` if the landing and archive folders
    can't be accessed from their URIs alone.
    """

    warehouse: Warehouse
    bank: TableSource
    dimensions: Sequence[Dimension] = DIMENSIONS
    versions: Versions = Versions.ANY
    threads: int = 4
    on_stored: Callable[[Table], None] = log_progress
    filesystem: FileSystem | None = None

    def run(self, landing_folder: str, archive_folder: str, run_time: datetime) -> None:
        """Process all files currently in the landing folder; `run_time` timestamps deletions."""
        landing = LandingFolder.open(
            self.warehouse.spark, landing_folder, self.filesystem
        )
        self._process(landing, archive_folder, run_time)

    def catch_up(self, landing_folder: str, archive_folder: str) -> list[date]:
        """Backfill with one run per pending file date, oldest first, and return those dates.

        Undated files are included in the first run. Files for completed dates are archived, so a
        rerun after a failure resumes from the first incomplete date.
        """
        landing = LandingFolder.open(
            self.warehouse.spark, landing_folder, self.filesystem
        )
        file_dates = sorted(landing.files.agg(collect_set("file_date")).first()[0])
        for file_date in file_dates:
            batch = landing.where(
                coalesce("file_date", lit(file_dates[0])) == file_date
            )
            self._process(
                batch, archive_folder, datetime.combine(file_date, RUN_TIME_OF_DAY)
            )
        return file_dates

    def bootstrap(self, run_time: datetime) -> None:
        """Create missing tables and publish the initial report, without any landing files."""
        for table in FEED_TABLES:
            if not self.warehouse.holds(table):
                self.warehouse.replace(table, table.empty(self.warehouse.spark))
        self._load_histories(run_time)
        self._screen_and_publish(run_time)

    def _process(
        self, landing: LandingFolder, archive_folder: str, run_time: datetime
    ) -> None:
        # Idempotency token: a restart with the same run time and files skips completed steps.
        token = f"{run_time:%Y%m%dT%H%M%S}-{landing.fingerprint()}"
        self._load_feeds(landing, token)
        self._load_histories(run_time, token)
        self._screen_and_publish(run_time, token)
        landing.archive(archive_folder)

    def _load_feeds(self, landing: Landing, token: str) -> None:
        def load_feed(feed: Feed) -> None:
            feed.load(self.warehouse, landing, token)
            self.on_stored(feed.table)

        run_concurrently(self.warehouse.spark, load_feed, FEEDS, self.threads)

    def _load_histories(self, run_time: datetime, token: str = "") -> None:
        def load_history(dimension: Dimension) -> Extract:
            table_source = (
                self.warehouse if dimension.source in FEED_TABLES else self.bank
            )
            source_df = table_source.read(dimension.source)
            extract = store_history(self.warehouse, dimension, source_df, run_time)
            self.on_stored(dimension.history)
            return extract

        if self.warehouse.written(LOAD_MARKS, token) is None:
            extracts = run_concurrently(
                self.warehouse.spark, load_history, self.dimensions, self.threads
            )
            change_times = {
                extract.dimension.mark: extract.change_times for extract in extracts
            }
            advance_watermarks(self.warehouse, change_times, token)

    def _screen_and_publish(self, run_time: datetime, token: str = "") -> None:
        if self.warehouse.written(ALERTS, token) is None:
            rule_engine = RuleEngine(self.warehouse, versions=self.versions)
            self.warehouse.replace(ALERTS, rule_engine.alerts(), token)
            self.on_stored(ALERTS)
        published = append_new_alerts(
            self.warehouse, self.warehouse.read(ALERTS), run_time.date()
        )
        self.on_stored(REPORT)
        advance_watermarks(self.warehouse, {REPORT_WATERMARK: published})
