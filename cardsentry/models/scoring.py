"""Supervised fraud scoring model trained on investigator-confirmed labels."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    hour,
    least,
    lit,
    log1p,
    radians,
    sin,
    tanh,
    when,
)

from cardsentry.fraud.rules import AmountProbing, ImpossibleTravel
from cardsentry.functions.banking import (
    DEPOSIT,
    REJECT,
    WITHDRAW,
    is_rejected,
    indicator,
)
from cardsentry.functions.times import DAY_S, timestamp_ntz_lit
from cardsentry.models.habits import (
    SURPRISAL_COLUMNS,
    Habits,
    add_transaction_features,
    add_sequence_features,
)
from cardsentry.schemas import TRANSACTION_COLUMNS

# Soft-clip amounts at this many standard deviations from the typical amount.
_EXCESS_LIMIT = 4.0
_REGULARIZATION = 0.001
# Each iteration scans the training data, and further iterations barely change the ranking.
_ITERATIONS = 20


def _build_feature_columns() -> dict[str, Column]:
    gap_s = col("gap_s")
    is_withdrawal = col("oper_type") == WITHDRAW
    is_retry = (col("prev1.oper_result") == REJECT) & (gap_s <= AmountProbing.limit_s)
    hour_angle = radians(hour("transaction_date") * 15)
    return {
        "log_amount": col("log_amount"),
        "amount_excess": tanh(col("amount_excess") / _EXCESS_LIMIT),
        **{name: col(name) for name in SURPRISAL_COLUMNS},
        "card_activity": log1p("known_operations"),
        "hour_sin": sin(hour_angle),
        "hour_cos": cos(hour_angle),
        "is_withdrawal": indicator(is_withdrawal),
        "is_deposit": indicator(col("oper_type") == DEPOSIT),
        "is_rejected": indicator(is_rejected()),
        "is_rejected_withdrawal": indicator(is_withdrawal & is_rejected()),
        "log_gap": log1p(least(gap_s, lit(DAY_S))),
        "is_retry": indicator(is_retry),
        "is_lower_retry": indicator(is_retry & (col("amount") < col("prev1.amount"))),
        "travelled": indicator(ImpossibleTravel().fires()),
    }


def build_examples(
    transactions: DataFrame, cities: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features for labelled transactions before `cutoff` and all later ones (null `label`).

    To prevent data leakage, labels from `cutoff` onward are dropped first, `Habits` is fitted only
    on earlier data, and the remaining features look back only to the card's previous transaction.
    """
    is_before_cutoff = col("transaction_date") < timestamp_ntz_lit(cutoff)
    label = when(is_before_cutoff, col("confirmed_fraud").cast("double")).alias("label")
    base_df = transactions.select(*TRANSACTION_COLUMNS, label)
    habits = Habits.learn(
        add_transaction_features(base_df.where(is_before_cutoff).distinct(), cities)
    )
    examples = add_sequence_features(base_df, cities).where(
        ~is_before_cutoff | col("label").isNotNull()
    )
    features = (
        column.cast("float").alias(name)
        for name, column in _build_feature_columns().items()
    )
    return habits.compare(examples, was_learned=is_before_cutoff).select(
        "transaction_id", "label", *features
    )


def train_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled `examples` and save it to a new directory.

    If either class is missing, the model gives every transaction the same score.
    """
    feature_names = list(_build_feature_columns())
    train_df = examples.where("label IS NOT NULL").select("label", *feature_names)
    if train_df.isEmpty():
        # MLlib can't fit an empty dataset; one all-zero row yields a model that always predicts 0.
        zero_columns = dict.fromkeys(train_df.columns, lit(0.0))
        train_df = examples.sparkSession.range(1).withColumns(zero_columns)
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=_REGULARIZATION, maxIter=_ITERATIONS
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict the fraud probability of each row in `examples` using the saved model."""
    predictions = PipelineModel.load(model_path).transform(examples)
    fraud_probability = F.round(vector_to_array(col("probability"))[1], 6)
    return predictions.select("transaction_id", fraud_probability.alias("score"))
