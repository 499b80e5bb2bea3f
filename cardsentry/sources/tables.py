"""Read-only table sources: a folder of Parquet tables, a catalog, or the bank's database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import Table
from cardsentry.sources import paths


class TableSource(Protocol):
    """Interface for reading the data mart's tables."""

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared schema."""


@dataclass(frozen=True)
class TableFolder:
    """A folder that stores each table as a Parquet file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        return paths.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))


@dataclass(frozen=True)
class CatalogSchema:
    """The tables of one schema in the Spark catalog, in any storage format."""

    spark: SparkSession
    schema: str

    def read(self, table: Table) -> DataFrame:
        return table.conform(self.spark.table(f"{self.schema}.{table.name}"))


@dataclass(frozen=True)
class Database:
    """A JDBC table source. The caller supplies the URL, credentials and table names.

    `options` are the Spark JDBC options shared by all tables. `table_options` holds per-table
    overrides, keyed by data mart table name: `dbtable` if the database uses a different name, and
    `partitionColumn`, `lowerBound`, `upperBound` and `numPartitions` for parallel reads.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )

    def read(self, table: Table) -> DataFrame:
        options = {
            "dbtable": table.name,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            **self.table_options.get(table.name, {}),
        }
        return table.conform(self.spark.read.format("jdbc").options(**options).load())
