"""Tests for the helpers shared by all corpus operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardsentry.llm import arrays
from cardsentry.llm import corpus as helpers
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.support.compare import assert_rows_equal


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \n\x0b\u00a0", max_size=40), min_size=2, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    text_bytes = arrays.to_utf8_bytes(pa.array(texts)[1:])
    hashes = arrays.hash_words(text_bytes, arrays.is_non_whitespace(text_bytes.values))
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_chunks_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["aa", None, "b", "a long one", "c", "d", "e", "f"])
    chunks = [
        chunk.to_pylist()
        for chunk in helpers.iter_text_chunks(texts, max_bytes=4, max_rows=3)
    ]
    assert chunks == [["aa", "", "b"], ["a long one"], ["c", "d", "e"], ["f"]]


def test_filter_after_annotate_evaluates_udf_once(spark):
    docs = with_conflicting_columns(make_corpus(spark, ["a", "bb", None]), "SIZE")
    annotated_df = helpers.annotate(
        docs, lambda texts: [arrays.to_utf8_bytes(texts).lengths], "size bigint"
    )
    filtered_df = annotated_df.where("size <> 1")
    assert filtered_df.columns == ["doc_id", "text", "odd.name", "size"]
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(filtered_df, [(1, "bb", "mine", 2), (2, None, "mine", 0)])


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_filter_by_keys_is_consistent_across_join_strategies(spark, monkeypatch, limit):
    monkeypatch.setattr(helpers, "MAX_BROADCAST_KEYS", limit)
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    keys_df = make_corpus(spark, [(5, ""), (5, ""), (2, ""), (None, "")]).select(
        "doc_id"
    )
    for keep_matches in (True, False):
        filtered_df = helpers.filter_by_keys(docs, col("doc_id"), keys_df, keep_matches)
        assert_rows_equal(
            filtered_df,
            [row for row in EDGE_CASE_ROWS if (row[0] in (2, 5)) == keep_matches],
        )
