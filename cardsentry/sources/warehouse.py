"""Storage for the data mart's tables: plain Parquet with atomic writes.

Spark can't overwrite Parquet atomically or while reading it, so every write goes to a new
numbered folder whose name encodes which earlier rows it supersedes:

    rep_fraud/write=000001_all_/report_dt=2024-02-20/...          overwrites the table
    rep_fraud/write=000002_none_run-7/report_dt=2024-02-23/...    appends rows, with token "run-7"
    rep_fraud/write=000003_2024-02-20..2024-02-21_/...            overwrites two day partitions
    rep_fraud/write=000012_from4_/...                             compacts appends 4 to 11

A write is committed once Spark creates its `_SUCCESS` marker, so a failed job leaves no partial
data visible. Only `free` deletes data. Each table must have only one writer at a time.
"""

import math
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsentry.schemas import REPORT, Table
from cardsentry.session import new_scratch_folder
from cardsentry.sources import paths
from cardsentry.sources.tables import TableFolder

_ALL = "all"
_NONE = "none"
_FROM = "from"
_FOLDER_NAME_PATTERN = re.compile(r"write=(\d+)_([^_]+)_([\w-]*)")
# Number of appends in the same tier that triggers a compaction.
MERGE_FACTOR = 8


class _Write(NamedTuple):
    number: int
    supersedes: str
    token: str
    folder: str

    @property
    def first(self) -> int:
        """The sequence number of the oldest write that this one covers."""
        if self.supersedes.startswith(_FROM):
            return int(self.supersedes.removeprefix(_FROM))
        return 0 if self.supersedes == _ALL else self.number

    @property
    def replaced_days(self) -> tuple[date, date] | None:
        start, separator, end = self.supersedes.partition("..")
        return (
            (date.fromisoformat(start), date.fromisoformat(end)) if separator else None
        )

    @property
    def only_adds(self) -> bool:
        return self.supersedes != _ALL and not self.replaced_days

    @property
    def tier(self) -> int:
        """The compaction tier: roughly how many times this write's rows have been compacted."""
        return int(math.log(self.number - self.first + 1, MERGE_FACTOR))


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under `root`.

    A table is seeded from `initial`, whose rows are read in place and never modified, or else
    starts empty. `adopted` is an allowlist of tables to seed and `ignored` is a denylist. Writes
    with a token are idempotent: they are applied once, however often a restarted job retries them.
    """

    spark: SparkSession
    root: str
    initial: TableFolder | None = None
    adopted: Collection[Table] | None = None
    ignored: Collection[Table] = ()
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        folder: str,
        adopted: Collection[Table] | None = None,
        ignored: Collection[Table] = (REPORT,),
    ) -> "Warehouse":
        """Create a warehouse in shared scratch space, seeded from the tables in `folder`.

        By default the report table starts empty, so it contains only what a job publishes.
        """
        return cls(
            spark,
            new_scratch_folder(spark),
            TableFolder(spark, folder),
            adopted,
            ignored,
        )

    def read(self, table: Table) -> DataFrame:
        """Return the current snapshot of the table. Later writes don't affect the result."""
        folders, replaced_ranges, has_initial_rows = self._layers(table)
        if not has_initial_rows:
            return self._scan(table, folders)
        df = self.initial.read(table)
        for start, end in replaced_ranges:
            df = df.where(~col(table.day_column).between(start, end))
        return df.union(self._scan(table, folders)) if folders else df

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._adopts(table) or any(map(self._is_complete, self._writes(table)))

    def written(self, table: Table, token: str) -> DataFrame | None:
        """Return the rows of the committed write with `token`, or None if there is none."""
        for write in self._writes(table) if token else []:
            if write.token == token and self._is_complete(write):
                return self._scan(table, [write.folder])
        return None

    def append(
        self, table: Table, df: DataFrame, token: str = "", arranged: bool = False
    ) -> DataFrame:
        """Append `df` to the table and return the written rows.

        Set `arranged` to skip the shuffle when each partition of `df` already spans few days.
        """
        return self._write(table, df, _NONE, token, arranged)

    def replace(self, table: Table, df: DataFrame, token: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(table, df, _ALL, token)

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        start: date,
        end: date = date.max,
        token: str = "",
    ) -> DataFrame:
        """Atomically replace days `start` through `end` with `df` and return the written rows."""
        if table.day_column is None:
            raise ValueError(f"{table.name} is not stored by day")
        return self._write(table, df, f"{start.isoformat()}..{end.isoformat()}", token)

    def compact(self, table: Table) -> None:
        """Compact the whole table, including its initial rows, into a single write."""
        self.replace(table, self.read(table))

    def merge_writes(self, table: Table) -> None:
        """Compact all live writes into one. Initial rows stay in place if all are appends."""
        live_writes = list(self._live(table))
        if len(live_writes) > 1 and all(write.only_adds for write in live_writes):
            self._merge(table, live_writes)
        elif len(live_writes) > 1:
            self.replace(table, self._in_few_files(table, self.read(table)))

    def merge_recent_appends(self, table: Table) -> None:
        """Compact the latest appends once a tier has accumulated `MERGE_FACTOR` of them.

        When called after every append, this keeps both read amplification (folders opened) and
        write amplification logarithmic in the number of appends. All tokens stay valid.
        """
        while appends := list(
            takewhile(lambda write: write.only_adds, self._live(table))
        ):
            candidates = list(
                takewhile(lambda write: write.tier <= appends[0].tier, appends)
            )
            if len(candidates) < MERGE_FACTOR:
                return
            self._merge(table, candidates)

    def superseded(self, table: Table) -> list[str]:
        """Return the folders of obsolete writes: overwritten, compacted or failed.

        They are safe to delete once no job is reading the table or waiting to be restarted.
        """
        live_writes = list(self._live(table))
        older = (
            write
            for write in self._writes(table)
            if live_writes and write < live_writes[0]
        )
        return sorted(write.folder for write in older if write not in live_writes)

    def free(self, table: Table) -> None:
        """Delete only the `superseded` folders written by this instance.

        Their idempotency tokens are discarded with them.
        """
        for folder in self._made.intersection(self.superseded(table)):
            paths.delete(self.spark, folder)

    def data_files(self, table: Table) -> DataFrame:
        """List `path` and `length` of the table's Parquet files under `root`, superseded or not."""
        table_dir = f"{self.root}/{table.name}"
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = reader.load(
            [table_dir] if paths.exists(self.spark, table_dir) else [], "binaryFile"
        )
        return files.select("path", "length")

    def _merge(self, table: Table, appends: list[_Write]) -> None:
        df = self._in_few_files(
            table, self._scan(table, [write.folder for write in appends])
        )
        self._write(table, df, f"{_FROM}{appends[-1].first}", "")

    @staticmethod
    def _in_few_files(table: Table, df: DataFrame) -> DataFrame:
        """Rebalance without increasing the file count. Partitioned tables rebalance on write."""
        if table.day_column:
            return df
        return df.hint("rebalance").coalesce(max(len(df.inputFiles()), 1))

    def _write(
        self,
        table: Table,
        df: DataFrame,
        supersedes: str,
        token: str,
        arranged: bool = False,
    ) -> DataFrame:
        if (existing_df := self.written(table, token)) is not None:
            return existing_df
        next_number = (
            max((write.number for write in self._writes(table)), default=0) + 1
        )
        name = f"write={next_number:06d}_{supersedes}_{token}"
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a token may hold only letters, digits, '_' and '-': {token!r}"
            )
        folder = f"{self.root}/{table.name}/{name}"
        df = table.conform(df)
        if table.day_column is None:
            writer = df.write
        elif arranged:
            writer = df.write.partitionBy(table.day_column)
        else:
            # Rebalance to limit the files per day while still splitting skewed partitions.
            writer = df.hint("rebalance", table.day_column).write.partitionBy(
                table.day_column
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._made.add(folder)
        return self._scan(table, [folder])

    def _writes(self, table: Table) -> list[_Write]:
        """List the table's writes, committed or not, newest first."""
        table_dir = f"{self.root}/{table.name}"
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, paths.list_children(self.spark, table_dir)
        )
        writes = (
            _Write(int(m[1]), m[2], m[3], f"{table_dir}/{m[0]}") for m in matches if m
        )
        return sorted(writes, reverse=True)

    def _is_complete(self, write: _Write) -> bool:
        return paths.exists(self.spark, f"{write.folder}/_SUCCESS")

    def _live(self, table: Table) -> Iterator[_Write]:
        """Yield the committed writes that no later write covers, newest first."""
        oldest_covered = math.inf
        for write in self._writes(table):
            if write.number < oldest_covered and self._is_complete(write):
                yield write
                oldest_covered = write.first

    def _adopts(self, table: Table) -> bool:
        if any(table.name == other.name for other in self.ignored):
            return False
        allowed = self.adopted is None or any(
            table.name == other.name for other in self.adopted
        )
        return allowed and self.initial is not None and self.initial.holds(table)

    def _layers(self, table: Table) -> tuple[list[str], set[tuple[date, date]], bool]:
        """Return the live folders, the replaced date ranges, and whether to read initial rows."""
        folders, replaced = [], set()
        for write in self._live(table):
            folders += (
                self._days_outside(table, write, replaced)
                if replaced
                else [write.folder]
            )
            if write.supersedes == _ALL:
                return folders, replaced, False
            if write.replaced_days:
                replaced.add(write.replaced_days)
        return folders, replaced, self._adopts(table)

    def _days_outside(
        self, table: Table, write: _Write, ranges: set[tuple[date, date]]
    ) -> list[str]:
        prefix = f"{table.day_column}="
        names = [
            n
            for n in paths.list_children(self.spark, write.folder)
            if n.startswith(prefix)
        ]
        days = (date.fromisoformat(name.removeprefix(prefix)) for name in names)
        live_days = (
            day for day in days if not any(start <= day <= end for start, end in ranges)
        )
        return [f"{write.folder}/{prefix}{day.isoformat()}" for day in live_days]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*folders).select(*table.columns)
