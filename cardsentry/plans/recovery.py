"""Inject failures into the nightly job and compute warehouse control totals after recovery."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, lit, when

from cardsentry.feeds import FEED_TABLES
from cardsentry.fraud.report import REPORT_WATERMARK
from cardsentry.functions.versions import is_open
from cardsentry.history.dimensions import DIMENSIONS
from cardsentry.plans.nightly import NightlyJob
from cardsentry.schemas import LOAD_MARKS, REPORT, Table
from cardsentry.sources.tables import TableSource


class PlannedStop(Exception):
    """Raised to simulate a failure during a run."""


def with_stop_after(job: NightlyJob, table: Table) -> NightlyJob:
    """Return a single-threaded copy of `job` that raises `PlannedStop` after writing `table`."""

    def inject_failure(stored_table: Table) -> None:
        job.on_stored(stored_table)
        if stored_table == table:
            raise PlannedStop(f"after storing {table.name}")

    return replace(job, threads=1, on_stored=inject_failure)


def run_with_restarts(
    job: NightlyJob,
    landing_folder: str,
    archive_folder: str,
    run_time: datetime,
    stops: Sequence[Table],
) -> None:
    """Stop after each table in `stops` and restart from stored state, then run to completion."""
    for table in stops:
        with suppress(PlannedStop):
            with_stop_after(job, table).run(landing_folder, archive_folder, run_time)
            raise RuntimeError(
                f"the run ended without reaching its stop after {table.name}"
            )
    job.run(landing_folder, archive_folder, run_time)


def compute_control_totals(tables: TableSource) -> DataFrame:
    """Return the row count, open version count and watermark of each table the job loads."""
    watermarks = {d.history: d.mark for d in DIMENSIONS} | {REPORT: REPORT_WATERMARK}

    def count_rows(table: Table) -> DataFrame:
        is_history = "effective_to" in table.columns
        return tables.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (count_if(is_open()) if is_history else lit(None).cast("long")).alias(
                "open_rows"
            ),
        )

    counts_df = reduce(DataFrame.union, map(count_rows, [*FEED_TABLES, *watermarks]))
    table_name = coalesce(
        *(
            when(watermark.names_row(), table.name)
            for table, watermark in watermarks.items()
        )
    )
    watermarks_df = tables.read(LOAD_MARKS).select(
        table_name.alias("table_name"), "max_update_dt"
    )
    return counts_df.join(watermarks_df, "table_name", "left")
