"""Tests for language identification: codewords, decoding and accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from cardsentry.llm import queries
from cardsentry.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_table_rows,
    with_conflicting_columns,
)


def make_examples(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    correctable_bits = (hamming_distances.min() - 1) // 2
    assert correctable_bits >= 1
    margins = 3.0 * codewords
    margins[:, :correctable_bits] *= -1
    model = LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    conflicting_margins = np.array([[2.0, -2.0]])
    uniform_scores = LanguageModel([], codewords, None, np.full((2, 2), 0.5)).decode(
        conflicting_margins
    )
    weighted_scores = LanguageModel(
        [], codewords, None, np.array([[0.9, 0.1], [0.5, 0.5]])
    ).decode(conflicting_margins)
    assert uniform_scores[0, 0] == pytest.approx(0.5)
    assert weighted_scores[0, 0] > 0.8


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_sampling_retains_rare_languages_and_mixed_text_is_ambiguous(spark):
    # Eight synthetic languages with disjoint alphabets.
    rng = Random(3)
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "абв", "αβγ"]

    def generate_text(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(60))

    rows = [
        (generate_text(alphabet), alphabet)
        for alphabet in alphabets * 12 + ["abc"] * 900
    ]
    model = fit_language_model(
        make_examples(spark, rows + rows[:1] * 500), max_examples=80
    )
    eval_texts = [
        *map(generate_text, alphabets),
        " ".join(map(generate_text, alphabets)),
    ]
    *monolingual_rows, mixed_row = (
        model.predict(make_corpus(spark, eval_texts)).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in monolingual_rows] == [
        (lang, False) for lang in alphabets
    ]
    assert mixed_row.ambiguous


@pytest.mark.parametrize("names", [[], ["en"], ["en", "xx"]])
def test_handles_edge_cases_with_zero_to_two_languages(spark, names):
    invalid_examples = [
        (None, "null text"),
        ("123 !", "no letter"),
        ("no language", None),
    ]
    model = fit_language_model(
        make_examples(
            spark, [*zip(["a plain row", "xxxx xx"], names), *invalid_examples]
        )
    )
    rows = model.predict(
        with_conflicting_columns(
            make_corpus(spark, EDGE_CASE_ROWS), "score", "lang_pred"
        )
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if row.doc_id in (1, 2, 3, 7) or not names:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
        else:
            assert row.lang_pred in names and 0.5 <= row.score <= 1
    assert model.predict(make_corpus(spark, [])).isEmpty()
