"""Test prefix token counts against encoding each prefix with the reference tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from cardsentry.llm import queries
from cardsentry.llm.byte_pairs import BytePairs, get_vocabulary_path
from cardsentry.llm.token_counts import count_tokens, count_prefix_tokens, truncate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'re",
    "'s",
    "ll",
    "e",
    "1",
    "2024",
    "\u0663",
    "é",
    "😀",
    "中文",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x85",
    "!",
    "<|endoftext|>",
    "<|",
    "a" * 55,
    "-" * 70,
    "antidisestablishmentarianism" * 2,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=9).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return BytePairs.load(get_vocabulary_path())


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_ids_and_prefix_counts_match_reference_tokenizer(encoder, library_ids, texts):
    ids = encoder.encode(pa.array(texts))
    counts = encoder.prefix_counts(pa.array(texts))
    for n, text in enumerate(texts):
        assert ids.row(n).tolist() == library_ids(text)
        assert counts.row(n).tolist() == [
            len(library_ids(text[:k])) for k in range(len(text) + 1)
        ]


def test_query_counts_match_reference_tokenizer(spark, medium_dir, library_ids):
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        count = len(library_ids(doc["text"]))
        expected.append((doc["doc_id"], len(doc["text"].encode()), count, count > 512))
    assert_rows_equal(
        queries.token_budgets(spark, medium_dir).drop("fit_chars", "fit_tokens"),
        expected,
    )


def test_budget_lookups_handle_non_monotonic_prefix_counts(spark, library_ids):
    text = "Understanding 😀 tokenization's   limits"
    counts = [len(library_ids(text[:n])) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    max_chars = [
        max(n for n, count in enumerate(counts) if count <= limit)
        for limit in range(12)
    ]

    counted = count_tokens(
        make_corpus(spark, [text]), get_vocabulary_path(), budget=2, keep_table=True
    )
    assert_rows_equal(
        counted.select("fit_chars", "fit_tokens"),
        [(max_chars[2], counts[max_chars[2]])],
    )
    table, n = col("prefix_tokens"), col("n")
    budgets = counted.withColumn("n", explode(sequence(lit(0), lit(11))))
    actual = budgets.select(
        truncate(col("text"), table, n), count_prefix_tokens(table, 5 * n)
    )
    assert_rows_equal(
        actual,
        [(text[: max_chars[k]], counts[min(5 * k, len(text))]) for k in range(12)],
    )


def test_edge_case_rows_and_empty_input(spark, library_ids):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "n_tokens")
    counted = count_tokens(docs, get_vocabulary_path(), budget=0)
    expected = [(doc_id, len(library_ids(text)), 0) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(counted.select("doc_id", "n_tokens", "fit_chars"), expected)
    assert count_tokens(
        make_corpus(spark, []), get_vocabulary_path(), budget=9
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.load(get_vocabulary_path("word_bpe_49k.json"))
