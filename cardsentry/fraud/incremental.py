"""Compute alerts incrementally, for a time range or for new rows, without a full recompute."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, row_number, struct, when

from cardsentry.fraud.operations import CARD_ORDER, build_card_sequencer
from cardsentry.fraud.owners import Versions
from cardsentry.fraud.rules import SEQUENCE_RULES
from cardsentry.fraud.screening import RuleEngine
from cardsentry.functions.banking import has_card, is_cash_out, is_rejected
from cardsentry.functions.times import (
    calendar_date,
    is_in_dates,
    timestamp_ntz_lit,
    add_seconds,
)
from cardsentry.operators.joins import lookup, null_safe_anti_join
from cardsentry.schemas import ALERTS, TRANSACTION_COLUMNS, TRANSACTIONS
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource
from cardsentry.sources.warehouse import Warehouse

ADDED = "added"
WITHDRAWN = "withdrawn"

# An alert depends only on operations up to MAX_RULE_WINDOW_S after its event time, and on at most
# LOOKBACK earlier operations of the same card, regardless of their age.
MAX_RULE_WINDOW_S = max(rule.limit_s for rule in SEQUENCE_RULES)
LOOKBACK = max(rule.lookback for rule in SEQUENCE_RULES)


def _select_with_lookback(transactions: DataFrame, start: Column) -> DataFrame:
    """Return distinct operations from `start` on, plus each card's last `LOOKBACK` before it."""
    # Each operation from `start` on gets its own window partition, so one pass selects both sets.
    partition_key = when(col("transaction_date") >= start, col("transaction_id")).alias(
        "_alone"
    )
    latest_first = Window.partitionBy("card_num", "_alone").orderBy(
        *map(desc, CARD_ORDER)
    )
    deduplicated = transactions.select(*TRANSACTION_COLUMNS, partition_key).distinct()
    # Spark also applies this limit map-side, so no single task receives a hot card's full history.
    ranked = deduplicated.withColumn("_place", row_number().over(latest_first))
    return ranked.where(col("_place") <= LOOKBACK).select(*TRANSACTION_COLUMNS)


def _find_probing_candidate_cards(period_rows: DataFrame) -> DataFrame:
    """Return cards whose first non-rejected operation in the period is a successful withdrawal.

    The attempts before such a withdrawal are the only part of any pattern that precedes its event
    time, so only these cards need operations from before the period.
    """
    first_operation = F.min(struct(*CARD_ORDER, is_cash_out().alias("is_cash_out")))
    by_card = period_rows.where(~is_rejected().eqNullSafe(True)).groupBy("card_num")
    return (
        by_card.agg(first_operation.alias("first"))
        .where("first.is_cash_out")
        .select("card_num")
    )


def compute_alerts_between(
    tables: TableSource,
    start_time: datetime,
    end_time: datetime | None = None,
    versions: Versions = Versions.ANY,
) -> DataFrame:
    """Return alerts with an event time from `start_time` to the optional `end_time`, inclusive.

    The period is read from files dated on or after its first day. One scan of the remaining data
    then fetches lookback rows for the cards that need them, plus any in-period rows in misdated
    files. A second scan runs only if such a row means that another card needs lookback rows.
    """
    transaction_time = col("transaction_date")
    start = timestamp_ntz_lit(start_time)
    transactions = tables.read(TRANSACTIONS).where(has_card())
    in_period = col("event_dt") >= start
    if end_time is not None:
        transactions = transactions.where(
            transaction_time
            <= add_seconds(timestamp_ntz_lit(end_time), MAX_RULE_WINDOW_S)
        )
        in_period &= col("event_dt") <= timestamp_ntz_lit(end_time)

    is_expected = (col("file_date") >= calendar_date(start)) & (
        transaction_time >= start
    )
    period_rows = materialize(
        transactions.where(is_expected).select(*TRANSACTION_COLUMNS)
    )
    candidate_cards = materialize(
        _find_probing_candidate_cards(period_rows).withColumn("_needs", lit(True))
    )
    remaining_rows = lookup(
        transactions.where(~is_expected), candidate_cards, "card_num", "left"
    )
    extra_rows = materialize(
        _select_with_lookback(
            remaining_rows.where(col("_needs") | (transaction_time >= start)), start
        )
    )
    rows = period_rows.union(extra_rows)
    if not extra_rows.where(transaction_time >= start).isEmpty():
        extra_cards = _find_probing_candidate_cards(
            rows.where(transaction_time >= start)
        )
        extra_cards = materialize(
            extra_cards.join(candidate_cards, "card_num", "left_anti")
        )
        if not extra_cards.isEmpty():
            earlier_rows = lookup(
                transactions.where(transaction_time < start), extra_cards, "card_num"
            )
            rows = rows.union(materialize(_select_with_lookback(earlier_rows, start)))
    return RuleEngine(tables, versions=versions).alerts(rows).where(in_period)


def get_context_transactions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return existing operations that may belong to a pattern that `incoming` completes or breaks.

    These are each affected card's operations from its earliest incoming one on, plus lookback rows.
    """
    start_times = incoming.groupBy("card_num").agg(
        F.min("transaction_date").alias("_first")
    )
    return _select_with_lookback(
        lookup(existing, materialize(start_times), "card_num"), col("_first")
    )


def compute_alert_changes(
    engine: RuleEngine, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the alerts added or withdrawn by appending `incoming` transactions to `existing`.

    A late-arriving transaction can complete an old pattern, or break one by falling between two of
    its operations. The existing transactions are scanned once.
    """
    incoming = materialize(incoming.select(*TRANSACTION_COLUMNS))
    context = materialize(get_context_transactions(incoming, existing))
    sequencer = build_card_sequencer(context.union(incoming))
    alerts_before = engine.alerts(context, sequencer=sequencer)
    alerts_after = engine.alerts(context.union(incoming), sequencer=sequencer)
    return (
        alerts_before.withColumn("gain", lit(-1))
        .union(alerts_after.withColumn("gain", lit(1)))
        .groupBy(*ALERTS.columns)
        .agg(F.sum("gain").alias("gain"))
        .where("gain <> 0")
        .withColumn("change_type", when(col("gain") > 0, ADDED).otherwise(WITHDRAWN))
        .select("change_type", *ALERTS.columns)
    )


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply `changes` to the alert table in a single idempotent write.

    Existing daily partitions are rewritten only when alerts are withdrawn.
    """
    withdrawn, added = (
        changes.where(col("change_type") == change_type)
        for change_type in (WITHDRAWN, ADDED)
    )
    days_by_type = dict(
        changes.groupBy("change_type").agg(collect_set("report_dt")).collect()
    )
    existing = warehouse.read(ALERTS)
    report_date = col("report_dt")
    new_alerts = null_safe_anti_join(
        ALERTS.conform(added),
        existing.where(is_in_dates(report_date, days_by_type.get(ADDED, []))),
    )
    if WITHDRAWN not in days_by_type:
        warehouse.append(ALERTS, new_alerts)
        return
    first_day = min(days_by_type[WITHDRAWN])
    last_day = max(days_by_type[WITHDRAWN])
    retained_alerts = null_safe_anti_join(
        existing.where(report_date.between(first_day, last_day)), withdrawn
    )
    warehouse.replace_days(
        ALERTS, retained_alerts.union(new_alerts), first_day, last_day
    )


def screen_latest_file(warehouse: Warehouse) -> DataFrame:
    """Update the alert table from the latest daily file and return the changes.

    If the alert table does not exist yet, it is first initialized from the earlier files.
    """
    transactions = warehouse.read(TRANSACTIONS)
    is_latest_file = col("file_date") == transactions.agg(F.max("file_date")).first()[0]
    existing = transactions.where(~is_latest_file)
    engine = RuleEngine(warehouse, repeated=True)
    if not warehouse.holds(ALERTS):
        warehouse.replace(ALERTS, engine.alerts(existing))
    changes = materialize(
        compute_alert_changes(engine, existing, transactions.where(is_latest_file))
    )
    apply_changes(warehouse, changes)
    return changes


def find_alerts_missed_by_watermark(
    tables: TableSource, watermark: datetime
) -> DataFrame:
    """Return alerts at or before `watermark` that depend on rows in files dated after it."""
    is_relevant = col("transaction_date") <= timestamp_ntz_lit(
        watermark + timedelta(seconds=MAX_RULE_WINDOW_S)
    )
    transactions = tables.read(TRANSACTIONS).where(is_relevant)
    is_on_time = col("file_date") <= watermark.date()
    on_time_rows = transactions.where(is_on_time)
    late_rows = transactions.where(~is_on_time)
    changes = compute_alert_changes(
        RuleEngine(tables, repeated=True), on_time_rows, late_rows
    )
    is_missed = (col("change_type") == ADDED) & (
        col("event_dt") <= timestamp_ntz_lit(watermark)
    )
    return changes.where(is_missed).drop("change_type")
