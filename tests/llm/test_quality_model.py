"""Test the discriminant analysis model against its textbook formula and held-out labels."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardsentry.llm import queries
from cardsentry.llm.quality_model import fit_quality_model, extract_text_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, quality int")


def test_scores_match_reference_formula(spark):
    rng = Random(1)
    texts = [generate_prose(rng, rng.randint(1, 9 + n % 2 * 9)) for n in range(120)]
    targets = np.arange(120) % 3 > 0
    ignored_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    train_labels = labels(spark, [*enumerate(map(int, targets)), *ignored_labels])
    docs = make_corpus(spark, texts)
    model = fit_quality_model(docs, train_labels, pooling=0.3, shrinkage=0.4)

    features = extract_text_features(pa.array(texts))
    class_features = [features[targets == label] for label in (0, 1)]
    pooled = sum(np.cov(x.T, bias=True) * len(x) for x in class_features) / len(
        features
    )
    variance = features.var(axis=0) + 1e-4
    densities = []
    for x in class_features:
        blended = 0.7 * np.cov(x.T, bias=True) + 0.3 * pooled
        cov = 0.6 * blended + np.diag(
            0.4 * variance * np.mean(np.diag(blended) / variance) + 1e-4
        )
        centered = features - x.mean(axis=0)
        distances = np.einsum("ni,ij,nj->n", centered, np.linalg.inv(cov), centered)
        densities.append(len(x) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(cov)))
    scores = [row.score for row in model.score(docs).orderBy("doc_id").collect()]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    targets = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_dir, "labels")
    }
    rows = queries.quality_scores(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        preds = [
            row.predicted
            for row in rows
            if row.held_out and targets.get(row.doc_id) == label
        ]
        assert preds.count(label) > 0.97 * len(preds)


@pytest.mark.parametrize(
    ("given", "constant"),
    [([], 0.5), ([(4, 1)], 1.0), ([(4, 0)], 0.0), ([(5, 1), (7, 0)], None)],
)
def test_edge_case_rows_with_few_labels(spark, given, constant):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "score", "quality", "words"
    )
    model = fit_quality_model(docs, labels(spark, given))
    rows = model.score(docs).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert scores[1] == scores[2]
    assert (
        scores[5] > 0.5 > scores[7]
        if constant is None
        else set(scores.values()) == {constant}
    )
    assert model.keep(docs, 0).columns == docs.columns
    assert model.score(make_corpus(spark, [])).isEmpty()
