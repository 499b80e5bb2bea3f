"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over a few transformed document-level features. Its covariance
is shrunk towards the pooled covariance and then towards a spherical covariance (Friedman,
"Regularized Discriminant Analysis", 1989). Fitting needs only sums and sums of products, so it uses
every labelled row without sampling.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from cardsentry.llm import arrays
from cardsentry.llm.corpus import annotate, measure_text, with_struct_fields
from cardsentry.operators.joins import lookup

# Each ASCII character class yields one feature: its fraction of a text's non-whitespace bytes.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"#$%&*<>\\^{|}~",
    "stops": b".,;:",
    "exclamations": b"!?",
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "repeated_words",
    "repeated_triples",
    *CHARACTER_CLASSES,
)
# Additive smoothing: count this many extra neutral five-byte words in every text, so that
# very short texts do not produce extreme ratios.
_PRIOR_WORDS = 20
_PRIOR_BYTES = 5 * _PRIOR_WORDS
# Keeps the covariance positive definite when all samples in a class are identical.
_MIN_VARIANCE = 1e-4

_CLASS_OF_BYTE = bytes(
    next(
        (n for n, chars in enumerate(CHARACTER_CLASSES.values()) if byte in chars), 255
    )
    for byte in range(256)
)


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text: log sizes and arcsine-square-root ratios."""
    text_bytes = arrays.to_utf8_bytes(texts)
    is_non_whitespace = arrays.is_non_whitespace(text_bytes.values)
    word_hashes = arrays.hash_words(text_bytes, is_non_whitespace)
    n_words = word_hashes.lengths + _PRIOR_WORDS
    n_bytes = (
        text_bytes.lengths
        - arrays.count_by_row(~is_non_whitespace, text_bytes.offsets)
        + _PRIOR_BYTES
    )
    n_lines = (
        arrays.count_by_row(text_bytes.values == ord("\n"), text_bytes.offsets) + 1
    )

    ratios = [
        np.array([len(row) - len(arrays.distinct(row)) for row in hashes.rows()])
        / n_words
        for hashes in (word_hashes, arrays.hash_ngrams(word_hashes, 3))
    ]
    byte_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    for class_id in range(len(CHARACTER_CLASSES)):
        ratios.append(
            arrays.count_by_row(byte_classes == class_id, text_bytes.offsets) / n_bytes
        )
    sizes = [n_words, n_bytes / n_words, n_words / n_lines]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    The inverse Cholesky factor is precomputed, so scoring is a matrix product.
    """

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """QDA model of low (0) and high (1) quality. Classes without training examples are omitted."""

    classes: dict[int, Gaussian]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of high quality for each feature vector."""
        if len(self.classes) < 2:
            return np.full(len(features), float(next(iter(self.classes), 0.5)))
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 based only on `text`. Null is treated as empty text.

        A model trained on one class returns that label as the score; with no classes it returns 0.5.
        """
        return with_struct_fields(docs, self._scored())

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least `min_score`, leaving the columns unchanged."""
        return docs.where(self._scored()["score"] >= min_score)

    def _scored(self) -> Column:
        return measure_text(
            lambda texts: [self.probabilities(extract_text_features(texts))],
            "score double",
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.3
) -> QualityModel:
    """Fit a model on the rows of `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `pooling` is the weight of the pooled covariance in each class's covariance. `shrinkage` then
    shrinks it towards a spherical covariance, scaled by each feature's total variance. Null ids and
    other labels are ignored. Labels are deduplicated but documents are not; an id with both labels
    contributes to both classes.
    """
    moments = _compute_class_moments(docs, labels)
    if not moments:
        return QualityModel({})
    counts, means, covariances = map(np.array, zip(*moments.values()))
    priors = counts / counts.sum()
    pooled = np.tensordot(priors, covariances, 1)
    total_variance = (
        pooled.diagonal() + priors @ np.square(means - priors @ means) + _MIN_VARIANCE
    )

    def regularize(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrinkage_target = total_variance * np.mean(blended.diagonal() / total_variance)
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * shrinkage_target + _MIN_VARIANCE
        )

    gaussians = map(Gaussian.of, priors, means, map(regularize, covariances))
    return QualityModel(dict(zip(moments, gaussians)))


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> dict[int, tuple]:
    """Compute each class's count, mean and covariance. Only features are shuffled, not raw text."""
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    features = annotate(
        docs.select("doc_id", "text"),
        lambda texts: extract_text_features(texts).T,
        schema,
    )
    valid_labels = (
        labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
    )
    products = [
        col(a) * col(b) for a, b in combinations_with_replacement(FEATURE_NAMES, 2)
    ]
    class_stats = (
        lookup(features, valid_labels, "doc_id")
        .groupBy("quality")
        .agg(F.count("*"), array(*map(avg, FEATURE_NAMES)), array(*map(avg, products)))
    )

    moments = {}
    upper_indices = np.triu_indices(len(FEATURE_NAMES))
    for label, count, mean, mean_products in sorted(class_stats.collect()):
        second_moment = np.zeros((len(FEATURE_NAMES), len(FEATURE_NAMES)))
        second_moment[upper_indices] = second_moment.T[upper_indices] = mean_products
        moments[int(label)] = count, mean, second_moment - np.outer(mean, mean)
    return moments
