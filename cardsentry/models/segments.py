"""Cluster cards by usage so that limits can be set per segment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from cardsentry.functions.banking import DEPOSIT, WITHDRAW, indicator
from cardsentry.models.habits import log_amount
from cardsentry.session import materialize, run_concurrently

USAGE_FEATURES = ["withdraw_share", "deposit_share", "log_amount"]

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)
# A standard deviation below this is floating-point noise in a constant feature.
_EPSILON = 1e-12


def compute_card_usage(transactions: DataFrame) -> DataFrame:
    """Compute `USAGE_FEATURES` for each card from its deduplicated transactions."""
    return (
        transactions.where("card_num IS NOT NULL")
        .select("transaction_id", "card_num", "oper_type", "amount")
        .distinct()
        .groupBy("card_num")
        .agg(
            avg(indicator(col("oper_type") == WITHDRAW)).alias("withdraw_share"),
            avg(indicator(col("oper_type") == DEPOSIT)).alias("deposit_share"),
            avg(log_amount()).alias("log_amount"),
        )
    )


def segment_cards(transactions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each card's usage and `segment`, assigned by k-means on the standardized features."""
    card_usage = materialize(compute_card_usage(transactions))
    means, stddevs = card_usage.agg(
        array(*map(avg, USAGE_FEATURES)), array(*map(stddev_pop, USAGE_FEATURES))
    ).first()
    standardized = [
        (col(name) - mean) / stddev if stddev and stddev > _EPSILON else lit(0.0)
        for name, mean, stddev in zip(USAGE_FEATURES, means, stddevs)
    ]
    # k-means fails if k exceeds the number of distinct points.
    num_clusters = (
        card_usage.select(array(standardized)).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return card_usage.withColumn("segment", lit(0))
    features_df = card_usage.withColumn(
        "features", array_to_vector(array(standardized))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(card_usage.sparkSession, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
