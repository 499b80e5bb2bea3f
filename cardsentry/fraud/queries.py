"""Fraud screening jobs that run on a folder of tables. Writes go to shared scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsentry.defaults import RUN_TIME
from cardsentry.fraud import (
    enrichment,
    evidence,
    export,
    incremental,
    reconciliation,
    renewals,
    repeats,
    report,
    rules,
)
from cardsentry.fraud.owners import Versions
from cardsentry.fraud.screening import RuleEngine
from cardsentry.history.marks import read_watermark
from cardsentry.schemas import ALERTS
from cardsentry.session import new_scratch_folder
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse


def rule_expired_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for operations made after the card owner's passport expired."""
    return RuleEngine(TableFolder(spark, sf_dir), [rules.ExpiredPassport()]).alerts()


def rule_blacklisted_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for operations by card owners whose passport is blacklisted."""
    return RuleEngine(
        TableFolder(spark, sf_dir), [rules.BlacklistedPassport()]
    ).alerts()


def rule_expired_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for operations made on or after the account agreement's expiry date."""
    return RuleEngine(TableFolder(spark, sf_dir), [rules.ExpiredAccount()]).alerts()


def rule_impossible_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for a card's consecutive operations in two cities, too close in time."""
    return RuleEngine(TableFolder(spark, sf_dir), [rules.ImpossibleTravel()]).alerts()


def rule_amount_probing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for withdrawals after three rapid rejected attempts with decreasing amounts."""
    return RuleEngine(TableFolder(spark, sf_dir), [rules.AmountProbing()]).alerts()


def fraud_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen all transactions with the five rules, overwrite the alert table and return it."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    return warehouse.replace(ALERTS, RuleEngine(warehouse).alerts())


def fraud_alerts_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for all five rules using only the current dimension versions."""
    return RuleEngine(TableFolder(spark, sf_dir), versions=Versions.CURRENT).alerts()


def fraud_alerts_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for all five rules using the dimension versions valid at transaction time."""
    return RuleEngine(TableFolder(spark, sf_dir), versions=Versions.AS_OF).alerts()


def fraud_alerts_with_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts a naive join without deduplication would raise, with duplicate counts."""
    return repeats.compute_alerts_with_duplicate_counts(TableFolder(spark, sf_dir))


def incremental_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the alert table from the latest daily file; return the added and withdrawn alerts."""
    return incremental.screen_latest_file(Warehouse.scratch(spark, sf_dir))


def alerts_missed_by_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late alerts that will never be published because the report watermark passed them."""
    tables = TableFolder(spark, sf_dir)
    return incremental.find_alerts_missed_by_watermark(
        tables, read_watermark(tables, report.REPORT_WATERMARK)
    )


def stale_expiry_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return expiry alerts that are false positives because the passport or account was renewed."""
    return renewals.find_stale_expiry_alerts(TableFolder(spark, sf_dir))


def fraud_report_publish(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish alerts after the report watermark, advance the watermark and return the report."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    report.screen_and_publish(warehouse, run_time.date())
    return report.read_report(warehouse)


def fraud_report_export(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the published report to `folder`, then publish and export the new alerts.

    Returns the export as any Parquet reader would see it. The folder defaults to scratch space.
    """
    warehouse = Warehouse.scratch(spark, sf_dir, ignored=())
    folder = folder or new_scratch_folder(spark)
    export.export_report(warehouse, folder)
    report.screen_and_publish(warehouse, run_time.date())
    export.export_report(warehouse, folder)
    return export.read_export(spark, folder)


def report_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the report with recomputed alerts by day and rule to find days to backfill."""
    return reconciliation.reconcile(TableFolder(spark, sf_dir))


def report_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each entry of the published report back to the operations that triggered it."""
    return evidence.trace_report_evidence(TableFolder(spark, sf_dir))


def enriched_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct operations with their current account, owner, terminal and blacklist status."""
    return enrichment.enrich_transactions(TableFolder(spark, sf_dir))


def unresolved_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions the rules miss because their card, account, client or city is unknown."""
    return enrichment.find_unresolved_transactions(TableFolder(spark, sf_dir))
