"""Source tables, business keys and tracked columns for the four SCD2 dimensions."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cardsentry import schemas
from cardsentry.functions.versions import OPEN_END, change_time, is_changed_after
from cardsentry.history.marks import Watermark
from cardsentry.operators.picks import keep_last_per_key
from cardsentry.schemas import Table


@dataclass(frozen=True)
class Dimension:
    """SCD2 load configuration for a source table. Create variants with `dataclasses.replace`.

    Only a change in a `tracked` column creates a new version. In the `open_ended` date columns,
    null means "never expires" and is stored as `OPEN_END`. If `daily_lists` is set, the source
    accumulates one full snapshot per `create_dt`, and only the latest reflects the current state.
    """

    name: str
    source: Table
    history: Table
    mark: Watermark
    key: str
    tracked: tuple[str, ...]
    open_ended: tuple[str, ...] = ()
    daily_lists: bool = False

    @property
    def attributes(self) -> tuple[str, ...]:
        """All history columns, tracked or not, except the business key and validity columns."""
        excluded_cols = {self.key, *schemas.VALIDITY_COLUMNS}
        return tuple(
            column for column in self.history.columns if column not in excluded_cols
        )

    @property
    def staging(self) -> Table:
        """The staging table for source rows changed since the watermark."""
        return Table(f"stg_{self.name}", self.source.types)

    @property
    def key_snapshot(self) -> Table:
        """The staging table for the keys currently in the source."""
        return Table(
            f"stg_{self.name}_keys", {self.key: "string", "source_rows": "bigint"}
        )

    def label(self) -> list[Column]:
        """Return the `dimension` and `business_key` columns for cross-dimension reports."""
        return [lit(self.name).alias("dimension"), col(self.key).alias("business_key")]

    def completed(self, source_df: DataFrame) -> DataFrame:
        """Fill null `update_dt` with `create_dt`, and null `open_ended` dates with `OPEN_END`."""
        filled_dates = {c: coalesce(c, lit(OPEN_END.date())) for c in self.open_ended}
        return source_df.withColumns({"update_dt": change_time(), **filled_dates})

    def changes(self, source_df: DataFrame, watermark: datetime) -> DataFrame:
        """Return source rows changed strictly after `watermark`, with defaults filled in."""
        return self.completed(source_df.where(is_changed_after(watermark)))

    def present_keys(self, source_df: DataFrame) -> DataFrame:
        """Return each key currently in the source, with its row count as `source_rows`."""
        present_df = source_df.where(self._is_present(source_df))
        return present_df.groupBy(self.key).agg(count("*").alias("source_rows"))

    def latest(self, changes_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the latest change per current source key, breaking ties by greatest attributes."""
        present_df = changes_df.where(self._is_present(source_df))
        return keep_last_per_key(
            present_df, [self.key], ["update_dt", *self.attributes]
        )

    def _is_present(self, source_df: DataFrame) -> Column:
        has_key = col(self.key).isNotNull()
        if not self.daily_lists:
            return has_key
        return has_key & (
            col("create_dt") == source_df.agg(F.max("create_dt")).scalar()
        )


ACCOUNTS = Dimension(
    "accounts",
    schemas.SRC_ACCOUNTS,
    schemas.ACCOUNTS_HIST,
    Watermark("BANK", "ACCOUNTS"),
    key="account",
    tracked=("client",),
)
CARDS = Dimension(
    "cards",
    schemas.SRC_CARDS,
    schemas.CARDS_HIST,
    Watermark("BANK", "CARDS"),
    key="account",
    tracked=("card_num",),
)
CLIENTS = Dimension(
    "clients",
    schemas.SRC_CLIENTS,
    schemas.CLIENTS_HIST,
    Watermark("BANK", "CLIENTS"),
    key="client_id",
    tracked=("passport_num",),
    open_ended=("passport_valid_to",),
)
TERMINALS = Dimension(
    "terminals",
    schemas.SRC_TERMINALS,
    schemas.TERMINALS_HIST,
    Watermark("MART", "TERMINALS"),
    key="terminal_id",
    tracked=("terminal_type", "terminal_city", "terminal_address"),
    daily_lists=True,
)

BANK_DIMENSIONS = (ACCOUNTS, CARDS, CLIENTS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
