"""Per-card behavioural profiles: amount, velocity, hour of day, transaction kind and home city.

Profiles consist of counts and sums, which allows partial aggregation before the shuffle. No fraud
labels are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expm1,
    hour,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    when,
)

from cardsentry.fraud.operations import build_card_sequencer
from cardsentry.fraud.owners import with_city
from cardsentry.functions.banking import (
    DEPOSIT,
    PAYMENT,
    WITHDRAW,
    is_rejected,
    indicator,
)
from cardsentry.functions.times import DAY_S, seconds_between
from cardsentry.operators.joins import lookup
from cardsentry.session import materialize

_OPERATION_TYPES = [PAYMENT, WITHDRAW, DEPOSIT]
_BAND_HOURS = 3

# Categorical transaction features and their cardinalities.
CATEGORICAL_FEATURES = {
    "hour_band": 24 // _BAND_HOURS,
    "kind": 2 * (len(_OPERATION_TYPES) + 1),
}
SURPRISAL_COLUMNS = [
    f"{name}_surprise" for name in ("city", "pace", *CATEGORICAL_FEATURES)
]

# Weight of the global prior, as a pseudo-count of transactions. Estimates for new cards shrink
# toward the global profile, while high-volume cards rely on their own history.
PRIOR_OPERATIONS = 10

# Added to the log-amount variance to keep it positive even for cards with a constant amount.
_MIN_VARIANCE = 0.01


def log_amount() -> Column:
    """Return ln(1 + abs(amount)), treating a null amount as 0."""
    return log1p(F.abs(coalesce(col("amount").cast("double"), lit(0.0))))


def add_transaction_features(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the `terminal_city`, `log_amount` and `CATEGORICAL_FEATURES` columns."""
    type_index = coalesce(
        array_position(lit(_OPERATION_TYPES), col("oper_type")), lit(0)
    )
    return with_city(transactions, cities).withColumns(
        {
            "log_amount": log_amount(),
            "hour_band": (hour("transaction_date") / _BAND_HOURS).cast("int"),
            "kind": (2 * type_index + indicator(is_rejected())).cast("int"),
        }
    )


def add_sequence_features(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Deduplicate transactions and add transaction and lag features.

    `prev1` is the card's previous transaction, and `gap_s` is the number of seconds since it.
    """
    lag_columns = ["transaction_date", "amount", "oper_result", "terminal_city"]
    sequencer = build_card_sequencer(transactions)
    features = add_transaction_features(sequencer.without_piles(transactions), cities)
    return (
        sequencer.with_previous(features, lag_columns, drop_copies=True)
        .withColumn("prev1", when(col("card_num").isNotNull(), col("prev1")))
        .withColumn(
            "gap_s", seconds_between("prev1.transaction_date", "transaction_date")
        )
    )


@dataclass(frozen=True)
class Habits:
    """Transaction feature aggregates: one row per card in `cards`, global totals in `everyone`."""

    cards: DataFrame
    everyone: Row

    @classmethod
    def learn(cls, transactions: DataFrame) -> "Habits":
        """Fit profiles on deduplicated transactions enriched by `add_transaction_features`."""
        agg_exprs = {
            "n": "count(*)",
            "amounts": "sum(log_amount)",
            "squares": "sum(log_amount * log_amount)",
        }
        for feature, cardinality in CATEGORICAL_FEATURES.items():
            agg_exprs |= {
                f"{feature}_{i}": f"count_if({feature} = {i})"
                for i in range(cardinality)
            }
        sums = [F.sum(name).alias(name) for name in agg_exprs]
        time_bounds = [F.min("since").alias("since"), F.max("until").alias("until")]
        card_stats = materialize(
            transactions.withColumns(
                dict.fromkeys(["since", "until"], col("transaction_date"))
            )
            .groupBy("card_num", "terminal_city")
            .agg(
                *time_bounds,
                *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
            )
            .groupBy("card_num")
            .agg(*time_bounds, *sums, F.max(struct("n", "terminal_city")).alias("home"))
            .withColumn(
                "scatter", F.expr("greatest(squares - amounts * amounts / n, 0)")
            )
        )
        period_s = seconds_between(F.min("since"), F.max("until")).alias("period_s")
        global_stats = card_stats.agg(
            period_s, F.sum("scatter").alias("scatter"), *sums
        )
        return cls(card_stats, global_stats.fillna(0).first())

    def compare(self, transactions: DataFrame, was_learned: Column) -> DataFrame:
        """Add features measuring how far each transaction deviates from its card's profile.

        Expects the output of `add_sequence_features`. `amount_excess` is a z-score, and the
        `SURPRISAL_COLUMNS` are negative log probabilities. Training rows, flagged by `was_learned`,
        are excluded from their own card's counts (leave-one-out) to avoid leakage.
        `known_operations` is the remaining transaction count.
        """
        self_count = indicator(was_learned & col("n").isNotNull())
        history_count = coalesce("n", lit(0)) - self_count

        def global_mean(stat_name: str) -> float:
            return self.everyone[stat_name] / max(self.everyone["n"], 1)

        def smoothed_mean(
            total: Column, prior: Column | float, weight: int = PRIOR_OPERATIONS
        ) -> Column:
            return (coalesce(total, lit(0)) + weight * prior) / (history_count + weight)

        def compute_surprisal(feature: str) -> Column:
            count_cols = [
                f"{feature}_{i}" for i in range(CATEGORICAL_FEATURES[feature])
            ]
            value = col(feature)
            priors = [
                (self.everyone[c] + 1) / (self.everyone["n"] + len(count_cols))
                for c in count_cols
            ]
            return -ln(
                smoothed_mean(
                    array(*count_cols)[value] - self_count, lit(priors)[value]
                )
            )

        amount = col("log_amount")
        mean_amount = smoothed_mean(
            col("amounts") - self_count * amount, global_mean("amounts"), weight=1
        )
        variance = smoothed_mean(col("scatter"), global_mean("scatter")) + _MIN_VARIANCE
        is_away = col("terminal_city") != col("home.terminal_city")
        away_probability = smoothed_mean(history_count - col("home.n"), 0.5, weight=1)
        # Probability of a gap this short or shorter, assuming Poisson arrivals at the card's rate.
        rate_per_second = (history_count + 1) / max(self.everyone["period_s"], DAY_S)
        gap_probability = -expm1(-rate_per_second * (col("gap_s") + 1))
        deviation_features = {
            "known_operations": history_count,
            "amount_excess": (amount - mean_amount) / sqrt(variance),
            "city_surprise": when(is_away, -ln(away_probability)).otherwise(0.0),
            "pace_surprise": coalesce(-ln(gap_probability), lit(0.0)),
            **{
                f"{feature}_surprise": compute_surprisal(feature)
                for feature in CATEGORICAL_FEATURES
            },
        }
        enriched = lookup(transactions, self.cards, "card_num", "left").withColumns(
            deviation_features
        )
        return enriched.select(*transactions.columns, *deviation_features)
