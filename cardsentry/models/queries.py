"""Queries that train and apply the models on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsentry.fraud.owners import get_terminal_cities
from cardsentry.models import anomaly, scoring, segments
from cardsentry.schemas import TRANSACTIONS
from cardsentry.session import materialize, new_scratch_folder
from cardsentry.sources.tables import TableFolder


def fraud_score_model(
    spark: SparkSession, sf_dir: str, cutoff: datetime = datetime(2024, 2, 22)
) -> DataFrame:
    """Train on fraud labels before `cutoff`, save the model, and score all later transactions."""
    tables = TableFolder(spark, sf_dir)
    model_folder = new_scratch_folder(spark)
    examples = materialize(
        scoring.build_examples(
            tables.read(TRANSACTIONS), get_terminal_cities(tables), cutoff
        )
    )
    scoring.train_model(examples, model_folder)
    return scoring.score(examples.where("label IS NULL"), model_folder)


def transaction_anomaly_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction against its card's profile."""
    tables = TableFolder(spark, sf_dir)
    return anomaly.compute_anomaly_scores(
        tables.read(TRANSACTIONS), get_terminal_cities(tables)
    )


def card_behaviour_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each card's usage features and assign it to one of four segments."""
    return segments.segment_cards(TableFolder(spark, sf_dir).read(TRANSACTIONS))
