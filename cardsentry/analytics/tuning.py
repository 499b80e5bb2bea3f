"""Rule tuning reports: precision and recall, threshold sweeps and city-pair statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardsentry.fraud.operations import build_card_sequencer, with_previous_operations
from cardsentry.fraud.owners import get_terminal_cities
from cardsentry.fraud.rules import ALL_RULES, AmountProbing, ImpossibleTravel
from cardsentry.fraud.screening import RuleEngine, any_fires
from cardsentry.functions.banking import has_card
from cardsentry.schemas import TRANSACTIONS
from cardsentry.sources.tables import TableSource

TimedRule = ImpossibleTravel | AmountProbing


def precision(tables: TableSource) -> DataFrame:
    """Compute precision and recall against the fraud labels, per rule and overall (`any`)."""
    transactions = tables.read(TRANSACTIONS)
    alerts = RuleEngine(tables).alerts(transactions, keep=["confirmed_fraud"])
    counts = (
        alerts.withColumn("event_type", explode(array("event_type", lit("any"))))
        .select("event_type", "transaction_id", "confirmed_fraud")
        .distinct()
        .groupBy("event_type")
        .agg(
            count("*").alias("flagged"),
            count("confirmed_fraud").alias("reviewed"),
            count_if("confirmed_fraud").alias("confirmed"),
        )
    )
    codes = [*(rule.event_type for rule in ALL_RULES), "any"]
    fraud_count = (
        transactions.where("confirmed_fraud")
        .agg(count_distinct("transaction_id"))
        .scalar()
    )
    return (
        _fill_missing_counts(
            counts, [struct(lit(code).alias("event_type")) for code in codes]
        )
        .withColumn("precision", try_divide("confirmed", "reviewed"))
        .withColumn("recall", try_divide("confirmed", fraud_count))
    )


def sweep_thresholds(tables: TableSource, variants: Sequence[TimedRule]) -> DataFrame:
    """Count the transactions and cards flagged by each rule variant, in a single pass."""
    variant_keys = [
        struct(
            lit(rule.event_type).alias("event_type"), lit(rule.limit_s).alias("limit_s")
        )
        for rule in variants
    ]
    fired_variants = array(
        *(when(rule.fires(), key) for rule, key in zip(variants, variant_keys))
    )
    counts = (
        _get_flagged_transactions(tables, variants)
        .select("card_num", inline(array_compact(fired_variants)))
        .groupBy("event_type", "limit_s")
        .agg(
            count("*").alias("transactions"), count_distinct("card_num").alias("cards")
        )
    )
    return _fill_missing_counts(counts, variant_keys)


def summarize_city_pairs(
    tables: TableSource, rule: ImpossibleTravel = ImpossibleTravel()
) -> DataFrame:
    """Summarize the hops flagged by the travel rule and their time gaps, per directed city pair."""
    route_keys = ["from_city", "to_city"]
    hops = _get_flagged_transactions(tables, [rule]).select(
        col("prev1.terminal_city").alias("from_city"),
        col("terminal_city").alias("to_city"),
        "card_num",
        rule.elapsed_s().alias("gap_s"),
    )
    # Reduce each route to a histogram of at most `limit_s` gap values, used for the exact median,
    # plus one row with a null gap where `groups` is the route's distinct card count.
    histogram = (
        hops.groupingSets(
            [[*route_keys, "gap_s"], [*route_keys, "card_num"]],
            *route_keys,
            "gap_s",
            "card_num"
        )
        .count()
        .groupBy(*route_keys, "gap_s")
        .agg(
            count("*").alias("groups"), expr("sum(IF(gap_s IS NULL, 0, count)) AS hops")
        )
    )
    route_window = Window.partitionBy(*route_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "upto": F.sum("hops").over(route_window.orderBy("gap_s")),
            "total": F.sum("hops").over(route_window),
        }
    )
    lower_median = expr("min(gap_s) FILTER (WHERE 2 * upto >= total)")
    upper_median = expr("min(gap_s) FILTER (WHERE 2 * upto > total)")
    return cumulative_histogram.groupBy(*route_keys).agg(
        F.sum("hops").alias("hops"),
        expr("max(groups) FILTER (WHERE gap_s IS NULL) AS cards"),
        F.min("gap_s").alias("min_gap_s"),
        ((lower_median + upper_median) / 2).alias("median_gap_s"),
    )


def _get_flagged_transactions(
    tables: TableSource, rules: Sequence[TimedRule]
) -> DataFrame:
    """Return the distinct transactions flagged by any of `rules`, with or without a card owner."""
    transactions = tables.read(TRANSACTIONS)
    columns = sorted({column for rule in rules for column in rule.reads})
    sequencer = build_card_sequencer(transactions)
    lookback = max(rule.lookback for rule in rules)
    with_card = transactions.where(has_card())
    operations = with_previous_operations(
        with_card, columns, get_terminal_cities(tables), sequencer, lookback
    )
    return operations.where(any_fires(rules))


def _fill_missing_counts(counts: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return a row of `counts` for each struct in `keys`, with zeros for missing keys."""
    expected_keys = counts.sparkSession.range(1, numPartitions=1).select(
        inline(array(*keys))
    )
    return expected_keys.join(counts, expected_keys.columns, "left").fillna(0)
