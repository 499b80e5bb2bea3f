"""Unsupervised anomaly scoring of transactions against each card's behavioural profile."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from cardsentry.models.habits import (
    SURPRISAL_COLUMNS,
    Habits,
    add_transaction_features,
    add_sequence_features,
)
from cardsentry.schemas import TRANSACTION_COLUMNS

# The standard deviation of the standard logistic distribution.
_LOGISTIC_STDDEV = math.pi / math.sqrt(3)


def compute_anomaly_scores(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Score each distinct transaction by its total surprisal under its card's profile.

    The surprisals for amount, velocity, hour, transaction kind and city are all negative log
    probabilities, so they are additive and comparable across cards. The amount term uses the
    upper-tail probability, modelling log amounts as logistic (like normal, with heavier tails).
    """
    transactions = transactions.select(*TRANSACTION_COLUMNS)
    profiles = Habits.learn(add_transaction_features(transactions.distinct(), cities))
    features = profiles.compare(
        add_sequence_features(transactions, cities), was_learned=lit(True)
    )
    scaled_z_score = col("amount_excess") * _LOGISTIC_STDDEV
    # Softplus, ln(1 + exp(x)), in a numerically stable form that avoids overflow.
    amount_surprisal = greatest(scaled_z_score, lit(0.0)) + log1p(
        exp(-F.abs(scaled_z_score))
    )
    anomaly_score = sum(map(col, SURPRISAL_COLUMNS), amount_surprisal)
    return features.select("transaction_id", "card_num", anomaly_score.alias("anomaly"))
