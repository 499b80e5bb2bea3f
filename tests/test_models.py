"""Tests for model quality on held-out labels and for the absence of label leakage."""

import math
from datetime import datetime

import numpy as np
import pytest

from cardsentry.models import queries
from cardsentry.models.segments import USAGE_FEATURES
from cardsentry.schemas import TRANSACTIONS
from tests.support import messy
from tests.support.builders import make_transaction, write_tables
from tests.support.compare import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    connect,
    settings,
    to_tuples,
)

CUTOFF = datetime(2024, 2, 22)


def compute_roc_auc(scores_df, folder):
    connection = connect(folder)
    connection.register("scores", scores_df.toDF("transaction_id", "score").toArrow())
    labelled_pdf = connection.sql("""
        SELECT DISTINCT transaction_id, score, confirmed_fraud
        FROM scores JOIN fact_transactions USING (transaction_id)
        WHERE confirmed_fraud IS NOT NULL""").df()
    is_fraud = labelled_pdf.confirmed_fraud.astype(bool)
    return (labelled_pdf.score.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def relabel_transactions(folder, label_fn):
    """Write the messy tables with each fraud label replaced by `label_fn(timestamp, label)`."""
    tables = messy.tables(seed=7)
    tables[TRANSACTIONS] = [
        (*row[:-1], label_fn(row[1], row[-1])) for row in tables[TRANSACTIONS]
    ]
    return write_tables(folder, tables)


def test_fraud_score_meets_auc_threshold_on_held_out_data(spark, large_dir):
    scores_df = queries.fraud_score_model(spark, large_dir)
    assert compute_roc_auc(scores_df, large_dir) >= 0.88


def test_all_held_out_transactions_are_scored_without_label_leakage(
    spark, messy_dir, tmp_path
):
    scores = to_tuples(queries.fraud_score_model(spark, messy_dir))
    held_out_ids = connect(messy_dir).sql(f"""
        SELECT DISTINCT transaction_id FROM fact_transactions
        WHERE transaction_date >= '{CUTOFF}'""")
    assert_rows_equal([row[:1] for row in scores], held_out_ids)
    assert len({score for _, score in scores}) > 1
    assert all(0 <= score <= 1 for _, score in scores)

    flipped_dir = relabel_transactions(
        tmp_path, lambda ts, label: label if ts < CUTOFF else not label
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        scores_after_flip = to_tuples(queries.fraud_score_model(spark, flipped_dir))
    assert dict(scores_after_flip) == pytest.approx(dict(scores), abs=2e-6)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_single_class_or_unlabelled_training_gives_constant_score(
    spark, tmp_path, verdict
):
    scores_df = queries.fraud_score_model(
        spark, relabel_transactions(tmp_path, lambda *_: verdict)
    )
    ((score,),) = to_tuples(scores_df.select("score").distinct())
    assert 0 <= score <= 1


def test_anomaly_score_meets_auc_threshold(spark, large_dir):
    scores_df = queries.transaction_anomaly_score(spark, large_dir).drop("card_num")
    assert compute_roc_auc(scores_df, large_dir) >= 0.83


def test_anomaly_score_covers_all_transactions_and_ignores_labels(
    spark, messy_dir, tmp_path
):
    scores = to_tuples(queries.transaction_anomaly_score(spark, messy_dir))
    all_transactions_sql = (
        "SELECT DISTINCT transaction_id, card_num FROM fact_transactions"
    )
    assert_rows_equal(
        [row[:2] for row in scores], connect(messy_dir).sql(all_transactions_sql)
    )
    assert all(math.isfinite(score) and score >= 0 for *_, score in scores)
    unlabelled_dir = relabel_transactions(tmp_path, lambda *_: None)
    assert_rows_equal(queries.transaction_anomaly_score(spark, unlabelled_dir), scores)


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_segments_have_low_inertia_and_assign_cards_to_nearest_centroid(
    spark, request, data
):
    cards = queries.card_behaviour_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    features = (cards[USAGE_FEATURES] - cards[USAGE_FEATURES].mean()) / cards[
        USAGE_FEATURES
    ].std(ddof=0)
    centroids = features.groupby(cards.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == cards.segment) >= 0.95
    assert (
        squared_distances[cards.index, cards.segment].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_card_features_use_deduplicated_transactions(spark, messy_dir):
    expected = connect(messy_dir).sql(
        """
        SELECT card_num, count(*) FILTER (oper_type = 'WITHDRAW') / count(*) AS withdraw_share,
            count(*) FILTER (oper_type = 'DEPOSIT') / count(*) AS deposit_share,
            avg(ln(1 + abs(coalesce(amount, 0)::DOUBLE))) AS log_amount
        FROM (SELECT DISTINCT * FROM fact_transactions) WHERE card_num IS NOT NULL GROUP BY 1"""
    )
    assert_rows_equal(
        queries.card_behaviour_segments(spark, messy_dir).drop("segment"), expected
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_models_handle_empty_and_tiny_inputs(spark, tmp_path, count):
    rows = [
        make_transaction(str(n), 20 * 86400, amount=n, card=str(n))
        for n in range(count)
    ]
    folder = write_tables(tmp_path, {TRANSACTIONS: rows})
    for query in (
        queries.fraud_score_model,
        queries.transaction_anomaly_score,
        queries.card_behaviour_segments,
    ):
        assert query(spark, folder).dropna().count() == count
