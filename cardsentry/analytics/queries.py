"""Entry points that run the analytical reports against a directory of tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsentry.analytics import (
    activity,
    casework,
    documents,
    terminals,
    tuning,
    volumes,
)
from cardsentry.defaults import RUN_TIME
from cardsentry.fraud.owners import get_terminal_cities
from cardsentry.fraud.rules import AmountProbing, ImpossibleTravel
from cardsentry.fraud.screening import RuleEngine
from cardsentry.schemas import TRANSACTIONS
from cardsentry.sources.tables import TableFolder


def alerts_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count alerts, transactions and passports by day and rule, with subtotals and grand total."""
    return casework.summarize_daily_alerts(
        RuleEngine(TableFolder(spark, sf_dir)).alerts()
    )


def client_alert_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flagged passport's alert counts and investigation priority."""
    return casework.build_client_alert_profiles(
        RuleEngine(TableFolder(spark, sf_dir)).alerts()
    )


def alert_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each passport's alerts into cases, so that a burst of alerts is investigated once."""
    engine = RuleEngine(TableFolder(spark, sf_dir))
    return casework.sessionize_alerts(engine.alerts(keep=["amount", "oper_result"]))


def rule_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the investigators' fraud labels."""
    return tuning.precision(TableFolder(spark, sf_dir))


def rule_threshold_sweep(
    spark: SparkSession,
    sf_dir: str,
    travel_limits_s: Sequence[int] = (600, 1800, 3600, 8600, 14400),
    probing_limits_s: Sequence[int] = (300, 600, 1200, 2400, 3600),
) -> DataFrame:
    """Count the operations and cards the travel and probing rules flag at each time threshold."""
    variants = [
        *map(ImpossibleTravel, travel_limits_s),
        *map(AmountProbing, probing_limits_s),
    ]
    return tuning.sweep_thresholds(TableFolder(spark, sf_dir), variants)


def travel_city_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize travel rule hits by city pair, to distinguish fraud routes from nearby towns."""
    return tuning.summarize_city_pairs(TableFolder(spark, sf_dir))


def travel_window_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the travel rule against all of a card's recent operations, not just the last one."""
    tables = TableFolder(spark, sf_dir)
    return activity.find_travel_conflicts(
        tables.read(TRANSACTIONS), get_terminal_cities(tables)
    )


def probing_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find amount-probing attacks of any length, including those ending without a withdrawal."""
    return activity.find_probing_runs(TableFolder(spark, sf_dir).read(TRANSACTIONS))


def card_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each operation with its card's rolling metrics, for velocity limits and scoring."""
    return activity.compute_card_velocity(TableFolder(spark, sf_dir).read(TRANSACTIONS))


def terminal_risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terminals in each city by travel and probing alerts."""
    return terminals.rank_terminals_by_risk(TableFolder(spark, sf_dir))


def compromised_terminals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely skimming terminals, where cards were used in the week before being defrauded."""
    return terminals.find_suspected_skimming_terminals(
        TableFolder(spark, sf_dir).read(TRANSACTIONS)
    )


def blacklist_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount transacted per blacklisted passport, before and since blacklisting."""
    return documents.compute_blacklist_exposure(TableFolder(spark, sf_dir))


def blacklist_former_passports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clients the blacklist rule misses because they replaced a blacklisted passport."""
    return documents.find_formerly_blacklisted_clients(TableFolder(spark, sf_dir))


def expiring_documents(
    spark: SparkSession,
    sf_dir: str,
    today: date = RUN_TIME.date(),
    days_ahead: int = 30,
) -> DataFrame:
    """Find passports and accounts expiring soon, with the card activity that will raise alerts."""
    start_date = today + timedelta(days=1)
    end_date = today + timedelta(days=days_ahead)
    return documents.find_expiring_documents(
        TableFolder(spark, sf_dir), start_date, end_date
    )


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active cards by city and day, as the denominator for alert rates."""
    tables = TableFolder(spark, sf_dir)
    return volumes.active_cards(tables.read(TRANSACTIONS), get_terminal_cities(tables))


def approx_amount_quantiles(
    spark: SparkSession, sf_dir: str, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount percentiles by type and result, to set limits and spot misparsed decimals."""
    return volumes.estimate_amount_quantiles(
        TableFolder(spark, sf_dir).read(TRANSACTIONS), permilles
    )


def approx_heavy_hitters(
    spark: SparkSession, sf_dir: str, one_in: int = 500
) -> DataFrame:
    """Find cards and terminals with a disproportionate share of all rejected operations."""
    return volumes.find_reject_heavy_hitters(
        TableFolder(spark, sf_dir).read(TRANSACTIONS), one_in
    )
