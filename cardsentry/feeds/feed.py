"""Base class for feeds: parse files, quarantine invalid input and append only new rows."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsentry.operators.joins import null_safe_anti_join
from cardsentry.schemas import Table
from cardsentry.session import cached
from cardsentry.sources.landing import Landing
from cardsentry.sources.warehouse import Warehouse

# File-level rejection reasons. These quarantine rows have no line number.
UNDATED = "undated"
UNREADABLE = "unreadable"

QUARANTINE_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}


class Feed(ABC):
    """A type of landing file and the target table it is appended to."""

    name: str
    table: Table
    needs_file_date = True

    @property
    def quarantine(self) -> Table:
        """The table of rejected files and rows, with their source location and rejection reason."""
        return Table(f"quarantine_{self.name}", QUARANTINE_SCHEMA)

    @abstractmethod
    def parse(self, landing: Landing) -> DataFrame:
        """Return one row per data line, with both the quarantine and target table columns.

        `reason` is null for valid lines.
        """

    def unseen(self, valid_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the deduplicated valid rows that are not yet in the target table."""
        return null_safe_anti_join(self.table.conform(valid_df).distinct(), existing_df)

    def read(self, landing: Landing) -> DataFrame:
        """Parse this feed's files. A file missing a required date yields one rejected row."""
        feed_landing = landing.where(col("feed") == self.name)
        if not self.needs_file_date:
            return self.parse(feed_landing)
        undated_df = feed_landing.files.where("file_date IS NULL")
        return self.parse(feed_landing.where("file_date IS NOT NULL")).unionByName(
            undated_df.select("file_path", lit(UNDATED).alias("reason")),
            allowMissingColumns=True,
        )

    def set_aside(self, warehouse: Warehouse, parsed_df: DataFrame) -> None:
        """Quarantine the invalid rows in `parsed_df`, skipping any already quarantined."""
        rejected_df = self.quarantine.conform(parsed_df.where("reason IS NOT NULL"))
        warehouse.append(
            self.quarantine,
            null_safe_anti_join(rejected_df, warehouse.read(self.quarantine)),
        )

    def store(
        self, warehouse: Warehouse, parsed_df: DataFrame, token: str = ""
    ) -> DataFrame:
        """Quarantine the invalid rows in `parsed_df`, then append and return the new valid rows."""
        self.set_aside(warehouse, parsed_df)
        new_df = self.unseen(
            parsed_df.where("reason IS NULL"), warehouse.read(self.table)
        )
        return warehouse.append(self.table, new_df, token)

    def load(
        self, warehouse: Warehouse, landing: Landing, token: str = ""
    ) -> DataFrame:
        """Load the feed and return the appended rows. Idempotent: a rerun appends nothing."""
        if (appended_df := warehouse.written(self.table, token)) is not None:
            return appended_df
        parsed_df = self.read(landing)
        with cached(parsed_df):
            return self.store(warehouse, parsed_df, token)
