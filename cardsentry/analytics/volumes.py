"""Volume metrics for alert rates and limits, mostly computed from fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from cardsentry.fraud.operations import select_operations
from cardsentry.functions.banking import is_rejected
from cardsentry.functions.times import calendar_date
from cardsentry.operators.joins import lookup
from cardsentry.schemas import MONEY

# A sketch keeps the 2 ** 14 smallest hashes: exact up to that many cards, then about 0.8% error.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts below this have at most 15 digits, so they round-trip through a double without loss.
DOUBLE_PRECISION_LIMIT = 10**13


def active_cards(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate distinct cards per city and day, per city, per day and overall.

    One sketch is built per city and day, then merged for the subtotals. Theta sketches depend only
    on the set of cards, so row order and duplicates do not affect the estimates.
    """
    with_city = select_operations(transactions, cities=cities)
    level = lit(["city_day", "city", "day", "total"])[grouping_id().cast("int")]
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        with_city.dropna(subset=["card_num", "terminal_city"])
        .groupBy(
            "terminal_city", calendar_date("transaction_date").alias("transaction_day")
        )
        # Sketches ignore empty strings, so hash the card number first.
        .agg(theta_sketch_agg(xxhash64("card_num"), SKETCH_BITS).alias("sketch"))
        .cube("terminal_city", "transaction_day")
        .agg(level.alias("level"), estimate.alias("active_cards"))
        .select("level", "terminal_city", "transaction_day", "active_cards")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Estimate amount quantiles by operation type and result; each is an observed amount."""
    group_key = struct("oper_type", "oper_result").alias("group")
    amounts = transactions.where("amount IS NOT NULL")
    probabilities = [permille / 1000 for permille in permilles]
    estimates = (
        amounts.select("transaction_id", "oper_type", "oper_result", "amount")
        .distinct()
        .groupBy("oper_type", "oper_result")
        .agg(
            count("*").alias("operations"),
            percentile_approx(
                col("amount").cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            group_key,
            "operations",
            posexplode("estimates").alias("position", "estimate"),
        )
    )
    # The sketch uses doubles, so map very large estimates back to their exact decimal amounts.
    large_amounts = (
        amounts.where(
            ~col("amount").between(-DOUBLE_PRECISION_LIMIT, DOUBLE_PRECISION_LIMIT)
        )
        .groupBy(group_key, col("amount").cast("double").alias("estimate"))
        .agg(F.min("amount").alias("exact"))
    )
    return lookup(estimates, large_amounts, ["group", "estimate"], "left").select(
        "group.*",
        lit(list(permilles))[col("position")].alias("permille"),
        "operations",
        coalesce("exact", col("estimate").try_cast(MONEY)).alias("amount"),
    )


def find_reject_heavy_hitters(transactions: DataFrame, one_in: int) -> DataFrame:
    """Find cards and terminals that account for at least 1 / `one_in` of all rejected operations.

    The counts are exact: deduplication already shuffles the rejects, and partial aggregation
    before the next shuffle costs little more than a sketch would.
    """
    rejects = transactions.where(is_rejected())
    total_rejects = rejects.agg(count_distinct("transaction_id")).scalar()
    return (
        rejects.selectExpr("transaction_id", "card_num AS card", "terminal")
        .distinct()
        .unpivot([], ["card", "terminal"], "kind", "item")
        .where("item IS NOT NULL")
        .groupBy("kind", "item")
        .agg(count("*").alias("rejects"))
        .where(col("rejects") * one_in >= total_rejects)
    )
