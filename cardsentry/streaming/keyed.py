"""Transaction streams whose per-card or per-terminal results can be updated by late data.

Results are stored as a change log of insertions and retractions, so a batch writes only the rows
it changes, no matter how late its data arrives.
"""

from abc import abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from cardsentry.functions.times import (
    calendar_date,
    is_in_dates,
    timestamp_ntz_lit,
    add_seconds,
)
from cardsentry.operators.copies import without_piles
from cardsentry.operators.joins import lookup, null_safe_anti_join
from cardsentry.schemas import TRANSACTION_COLUMNS, Table
from cardsentry.session import materialize, estimate_num_partitions
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.job import StreamJob


def change_log_table(table: Table) -> Table:
    """Return the change log table for `table`: `gain` is 1 for insertions, -1 for retractions."""
    return table.extended(gain="int")


def compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum `gain` for each distinct change log row and drop the rows that net to zero."""
    totals_df = changes_df.groupBy(changes_df.drop("gain").columns).agg(
        F.sum("gain").alias("gain")
    )
    return totals_df.where("gain <> 0")


@dataclass(frozen=True)
class Horizon:
    """The cutoff time for each key in a batch, before which the key's results cannot change."""

    warehouse: Warehouse
    key: str
    times: DataFrame
    earliest: datetime

    def moved_back(self, seconds: int) -> "Horizon":
        """Return a copy with every key's horizon shifted earlier by `seconds`."""
        times_df = self.times.withColumn("_horizon", add_seconds("_horizon", -seconds))
        offset = min(timedelta(seconds=seconds), self.earliest - datetime.min)
        return replace(self, times=times_df, earliest=self.earliest - offset)

    def recent_days(self, table: Table) -> DataFrame:
        """Read the stored rows for all keys, starting from the date of the earliest horizon."""
        df = self.warehouse.read(table)
        # Python datetimes stop at datetime.min, but Spark timestamps can be earlier.
        if self.earliest == datetime.min:
            return df
        return df.where(
            col(table.day_column) >= calendar_date(timestamp_ntz_lit(self.earliest))
        )

    def read(self, table: Table, time_col: str) -> DataFrame:
        """Read the stored rows whose `time_col` is at or after their key's horizon."""
        return self._beyond(self.recent_days(table), time_col)

    def results(self, table: Table, time_col: str) -> DataFrame:
        """Like `read`, but resolve the table's change log to its current rows."""
        return compute_net_changes(self.read(change_log_table(table), time_col)).drop(
            "gain"
        )

    def revise(self, table: Table, time_col: str, df: DataFrame, token: str) -> None:
        """Log the diff that makes results from the horizon on match `df`, which must be distinct."""
        self.log_difference(table, time_col, self._beyond(df, time_col), token)

    def log_difference(
        self, table: Table, time_col: str, df: DataFrame, token: str
    ) -> None:
        """Like `revise`, but assume that every row of `df` is at or after the horizon."""
        log_table = change_log_table(table)
        changes_df = log_table.conform(df.withColumn("gain", lit(1)))
        if self.warehouse.holds(log_table):
            reversals_df = self.read(log_table, time_col).withColumn(
                "gain", -col("gain")
            )
            changes_df = compute_net_changes(changes_df.unionByName(reversals_df))
        self.warehouse.append(log_table, changes_df, token)

    def _beyond(self, df: DataFrame, time_col: str) -> DataFrame:
        return (
            lookup(df, self.times, self.key)
            .where(f"{time_col} >= _horizon")
            .drop("_horizon")
        )


class KeyedJob(StreamJob):
    """Stores deduplicated transactions and updates the results for keys with new transactions."""

    table: Table
    key: str
    columns: tuple[str, ...]

    @property
    def appended_tables(self) -> list[Table]:
        return [self.seen, change_log_table(self.table)]

    @property
    def seen(self) -> Table:
        """The state table of distinct transactions seen so far, with only the required columns."""
        required_cols = (self.key, "transaction_date", "transaction_id", *self.columns)
        types = {column: TRANSACTION_COLUMNS[column] for column in required_cols} | {
            "transaction_day": "date"
        }
        return Table(f"{self.name}_transactions", types, day_column="transaction_day")

    @abstractmethod
    def revise(self, new_df: DataFrame, horizon: Horizon, token: str) -> None:
        """Update the results for `new_df`; `horizon` holds each key's earliest new timestamp."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.where(col(self.key).isNotNull())
        return self.seen.conform(
            keyed_df.withColumn("transaction_day", calendar_date("transaction_date"))
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        new_df = self._store_new(batch_df, token)
        times_df = materialize(
            new_df.groupBy(self.key).agg(F.min("transaction_date").alias("_horizon"))
        )
        earliest = times_df.agg(F.min("_horizon")).first()[0]
        if earliest is not None:
            self.revise(
                new_df, Horizon(self.warehouse, self.key, times_df, earliest), token
            )

    def result(self) -> DataFrame:
        log_df = self.warehouse.read(change_log_table(self.table))
        # Rows are only reinserted after a retraction, so skip the aggregation if there are none.
        return (
            log_df
            if log_df.where("gain < 0").isEmpty()
            else compute_net_changes(log_df)
        ).drop("gain")

    def _store_new(self, batch_df: DataFrame, token: str) -> DataFrame:
        """Append new transactions, using a single shuffle to deduplicate and cluster by day."""
        new_df = filter_new_transactions(
            self.warehouse, self.seen, without_piles(batch_df, "transaction_id")
        )
        range_cols = [self.seen.day_column, "transaction_id"]
        num_partitions = estimate_num_partitions(
            batch_df.sparkSession, batch_df.count()
        )
        new_df = (
            new_df.repartitionByRange(num_partitions, *range_cols)
            if num_partitions
            else new_df.repartitionByRange(*range_cols)
        )
        return self.warehouse.append(self.seen, new_df.distinct(), token, arranged=True)


def filter_new_transactions(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Return the transactions not yet in `table`, scanning only the days present in `df`."""
    if not warehouse.holds(table):
        return df
    days = df.agg(collect_set(table.day_column)).first()[0]
    existing_df = warehouse.read(table).where(is_in_dates(table.day_column, days))
    return null_safe_anti_join(df, existing_df, ["transaction_id"])
