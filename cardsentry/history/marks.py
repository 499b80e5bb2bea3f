"""High watermarks that track the progress of each incremental load."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.schemas import LOAD_MARKS
from cardsentry.sources.tables import TableSource
from cardsentry.sources.warehouse import Warehouse

# The default for a missing watermark, and the value written after an empty initial load.
INITIAL_WATERMARK = datetime(1800, 1, 1)
EMPTY_LOAD_WATERMARK = datetime(1900, 1, 1)


class Watermark(NamedTuple):
    """Identifier of an incremental load's watermark."""

    schema_name: str
    table_name: str

    def names_row(self) -> Column:
        """Return a predicate matching this watermark's row in the watermark table."""
        return (col("schema_name") == self.schema_name) & (
            col("table_name") == self.table_name
        )


def read_watermarks(
    tables: TableSource, watermarks: Sequence[Watermark]
) -> list[datetime]:
    """Collect the watermark timestamps to the driver so that filters on them can be pushed down."""
    table_filter = col("table_name").isin(
        [watermark.table_name for watermark in watermarks]
    )
    rows = tables.read(LOAD_MARKS).where(table_filter).collect()
    stored_timestamps = {
        Watermark(schema, table): timestamp for schema, table, timestamp in rows
    }
    return [
        stored_timestamps.get(watermark, INITIAL_WATERMARK) for watermark in watermarks
    ]


def read_watermark(tables: TableSource, watermark: Watermark) -> datetime:
    """Return the timestamp of a single watermark."""
    return read_watermarks(tables, [watermark])[0]


def advanced(
    watermarks_df: DataFrame, loaded_timestamps: Mapping[Watermark, DataFrame]
) -> DataFrame:
    """Return the updated watermark table, with the `action` taken on each row.

    `loaded_timestamps` maps each watermark to a single-column DataFrame of the timestamps loaded.
    Watermarks never decrease, and a missing one is inserted even if its load was empty.
    """
    combined_df = watermarks_df.withColumnRenamed("max_update_dt", "old")
    for watermark, timestamps_df in loaded_timestamps.items():
        latest_df = timestamps_df.toDF("time").select(
            lit(watermark.schema_name).alias("schema_name"),
            lit(watermark.table_name).alias("table_name"),
            F.max("time").alias("new"),
        )
        combined_df = combined_df.unionByName(latest_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("schema_name", "table_name")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(
            "schema_name",
            "table_name",
            coalesce(
                greatest("old", "new"), timestamp_ntz_lit(EMPTY_LOAD_WATERMARK)
            ).alias("max_update_dt"),
            when(col("old").isNull(), "inserted")
            .when(col("new") > col("old"), "advanced")
            .otherwise("kept")
            .alias("action"),
        )
    )


def advance_watermarks(
    warehouse: Warehouse,
    loaded_timestamps: Mapping[Watermark, DataFrame],
    token: str = "",
) -> DataFrame:
    """Write and return the updated watermarks. Call this only after the loaded data is written."""
    watermarks_df = advanced(warehouse.read(LOAD_MARKS), loaded_timestamps)
    return warehouse.replace(LOAD_MARKS.extended(action="string"), watermarks_df, token)


def rewind_watermark(
    warehouse: Warehouse, watermark: Watermark, timestamp: datetime
) -> None:
    """Cap `watermark` at `timestamp` so that the next load reprocesses any later changes."""
    rewound = least(
        "max_update_dt", when(watermark.names_row(), timestamp_ntz_lit(timestamp))
    )
    warehouse.replace(
        LOAD_MARKS, warehouse.read(LOAD_MARKS).withColumn("max_update_dt", rewound)
    )
