"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits (Dietterich and Bakiri, 1995). For each bit, a
logistic classifier over hashed byte n-grams predicts its sign. Loss-weighted decoding (Escalera,
Pujol and Radeva, 2008) then picks the nearest codeword by summing the classifiers' losses, each
weighted by that classifier's reliability for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)

from cardsentry.llm import arrays
from cardsentry.llm.corpus import annotate, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
LONGEST_NGRAM = 4
_BUCKET_BITS = 13
_BUCKETS = 1 << _BUCKET_BITS
# Knuth's multiplicative hash constant for 32-bit integers.
_MULTIPLIER = np.uint32(2654435761)
# Feature vectors are dense, so limit how many are in memory at once.
_ROWS_PER_CHUNK = 64
_TRAINING_STEPS = 1200
_LEARNING_RATE = 0.5
_EXCERPT_WORDS = 8
# Up to this many languages, use an exhaustive code with one bit per possible binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one codeword per language: exhaustive, or the best separated of 200 random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    off_diagonal = ~np.eye(num_languages, dtype=bool)
    return min(candidates, key=lambda code: (code @ code.T)[off_diagonal].max()).astype(
        int
    )


def extract_ngram_features(texts: pa.StringArray) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed byte n-gram relative frequencies.

    Text is lowercased. ASCII digits, symbols and control characters carry little language signal,
    so they are treated as spaces.
    """
    encoded = arrays.to_utf8_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    data = np.frombuffer(
        encoded.values.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    row_starts = np.repeat(np.arange(len(texts)) * _BUCKETS, encoded.lengths)
    counts = np.zeros(len(texts) * _BUCKETS, np.float32)
    ngrams = np.zeros(len(data), np.uint32)
    for _ in range(LONGEST_NGRAM):
        ngrams[1:] = ngrams[:-1] << 8
        ngrams[encoded.offsets[:-1]] = 0
        ngrams |= data
        np.add.at(
            counts,
            row_starts + (ngrams * _MULTIPLIER >> 32 - _BUCKET_BITS),
            np.float32(1),
        )
    counts = counts.reshape(len(texts), _BUCKETS)
    counts /= (LONGEST_NGRAM * encoded.lengths[:, None]).astype(np.float32)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    `code` and `reliability` have one row per language, and `weights` has one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities."""
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the gap approximates the log odds.
        scores = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, min_lead: float = 0.3) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous`, using only the full `text`.

        A prediction is ambiguous if it leads the second-best score by less than `min_lead`. Ties go
        to the language that sorts first. Null texts, texts without letters, and all texts scored
        by a model without training data get `und` with score 0 and are marked ambiguous.
        """

        def predict_batch(texts: pa.StringArray) -> list:
            probs = self.decode(extract_ngram_features(texts) @ self.weights)
            sorted_probs = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = np.where(
                has_letters, np.take(self.languages, probs.argmax(axis=1)), UNDETERMINED
            )
            sorted_probs[predictions == UNDETERMINED] = 0
            return [
                predictions,
                sorted_probs[:, -1],
                sorted_probs[:, -1] - sorted_probs[:, -2] < min_lead,
            ]

        schema = "lang_pred string, score double, ambiguous boolean"
        return annotate(docs, predict_batch, schema, max_rows=_ROWS_PER_CHUNK)


def fit_language_model(examples: DataFrame, max_examples: int = 6000) -> LanguageModel:
    """Fit a model on at most `max_examples` rows of `text` and `lang`, balanced across languages.

    Rows with no language or no letters are ignored, and duplicates count once. Sampling depends
    only on row content. A single task fits all bit classifiers and returns just the weights.
    """
    valid_examples = examples.select("text", "lang").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_examples.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(sorted(lang_counts.limit(MAX_LANGUAGES + 1).collect()))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    languages = list(lang_counts) or [UNDETERMINED]
    code = build_codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages, code, np.zeros((_BUCKETS, 0)), np.zeros(code.shape)
        )

    # Approximate each text's rank within its language, ordered by hash.
    lang_idx = array_position(lit(languages), col("lang")).cast("int") - 1
    approx_rank = (
        pmod(xxhash64("text"), lit(2**52))
        / 2**52
        * lit(list(lang_counts.values()))[lang_idx]
    )
    sample = (
        valid_examples.select(
            approx_rank.alias("turn"), lang_idx.alias("language"), "text"
        )
        .where(col("turn") < 2 * max_examples / len(languages))
        .distinct()
        .orderBy("turn", "language")
        .limit(max_examples)
    )
    schema = "weights array<float>, reliability array<double>"
    (fitted,) = sample.mapInArrow(partial(_fit_bit_classifiers, code), schema).collect()
    weights = np.array(fitted.weights, np.float32).reshape(_BUCKETS, -1)
    return LanguageModel(
        languages, code, weights, np.reshape(fitted.reliability, code.shape)
    )


def _fit_bit_classifiers(
    code: np.ndarray, sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit logistic regressions for all bits with AdaGrad and estimate per-language reliability."""
    rng = np.random.default_rng(0)
    examples = [
        example
        for batch in sample
        for example in _generate_training_examples(batch, rng)
    ]

    def build_dense_batch(indices: np.ndarray) -> tuple[list[int], np.ndarray]:
        features = np.zeros((len(indices), _BUCKETS), np.float32)
        for row, i in zip(features, indices):
            _, buckets, values = examples[i]
            row[buckets] = values
        return [examples[i][0] for i in indices], features

    weights = np.zeros((_BUCKETS, code.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-2)
    for _ in range(_TRAINING_STEPS if examples else 0):
        labels, features = build_dense_batch(
            rng.integers(len(examples), size=_ROWS_PER_CHUNK)
        )
        errors = (np.tanh(features @ weights / 2) - code[labels].astype(np.float32)) / 2
        gradient = features.T @ errors
        squared_grad_sum += np.square(gradient)
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    correct_counts = np.ones(code.shape)
    for indices in np.array_split(
        np.arange(len(examples)), len(examples) // _ROWS_PER_CHUNK + 1
    ):
        labels, features = build_dense_batch(indices)
        np.add.at(correct_counts, labels, features @ weights * code[labels] > 0)
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    yield pa.record_batch(
        {"weights": [weights.ravel()], "reliability": [reliability.ravel()]}
    )


def _generate_training_examples(
    batch: pa.RecordBatch, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield sparse features for each full text and for a random excerpt to simulate short texts."""
    texts = iter_text_chunks(batch["text"], max_rows=1)
    for label, (text,) in zip(batch["language"].to_pylist(), texts):
        words = text.as_py().split()
        start = rng.integers(len(words))
        excerpt = " ".join(words[start : start + 1 + rng.integers(_EXCERPT_WORDS)])
        for row in extract_ngram_features(pa.array([text.as_py(), excerpt])):
            buckets = np.flatnonzero(row > 0)
            yield label, buckets.astype(np.uint16), row[buckets].astype(np.float16)
