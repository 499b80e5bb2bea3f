"""End-to-end pipeline runs over a folder of tables.

The warehouse is seeded with that folder's tables, and `landing_files` is unpacked into a real
landing folder. All writes and file moves happen in shared scratch space.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsentry.defaults import RUN_TIME
from cardsentry.feeds import FEED_TABLES
from cardsentry.fraud.report import read_report
from cardsentry.plans.nightly import NightlyJob
from cardsentry.plans.recovery import compute_control_totals, run_with_restarts
from cardsentry.plans.upkeep import compact_warehouse
from cardsentry.schemas import ACCOUNTS_HIST, LANDING_FILES, REPORT, TRANSACTIONS
from cardsentry.session import new_scratch_folder
from cardsentry.sources.landing import unpack_files
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse


def _create_job_and_folders(
    spark: SparkSession, sf_dir: str
) -> tuple[NightlyJob, str, str]:
    tables = TableFolder(spark, sf_dir)
    job = NightlyJob(Warehouse.scratch(spark, sf_dir), bank=tables)
    return job, unpack_files(tables.read(LANDING_FILES)), new_scratch_folder(spark)


def daily_run(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly job end to end and return the published report."""
    job, landing, archive = _create_job_and_folders(spark, sf_dir)
    job.run(landing, archive, run_time)
    return read_report(job.warehouse)


def daily_run_restart(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stop and restart the nightly job three times; return the warehouse's control totals."""
    job, landing, archive = _create_job_and_folders(spark, sf_dir)
    run_with_restarts(
        job, landing, archive, run_time, stops=[TRANSACTIONS, ACCOUNTS_HIST, REPORT]
    )
    return compute_control_totals(job.warehouse)


def daily_run_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly job once per pending date; return the report with each row's run date."""
    job, landing, archive = _create_job_and_folders(spark, sf_dir)
    job.catch_up(landing, archive)
    return job.warehouse.read(REPORT)


def warehouse_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill pending dates, then compact; return row counts and storage usage per main table."""
    job, landing, archive = _create_job_and_folders(spark, sf_dir)
    job.catch_up(landing, archive)
    return compact_warehouse(job.warehouse)


def first_run_bootstrap(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build histories, watermarks and alerts from only the facts and sources; return the report."""
    warehouse = Warehouse.scratch(spark, sf_dir, adopted=FEED_TABLES)
    NightlyJob(warehouse, bank=TableFolder(spark, sf_dir)).bootstrap(run_time)
    return read_report(warehouse)
