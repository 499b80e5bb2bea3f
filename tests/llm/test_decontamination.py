"""Tests for retrieval against exhaustive scoring, and for leak detection on synthetic benchmarks."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from cardsentry.llm import queries
from cardsentry.llm.decontamination import (
    FULL_SCORE,
    Decontaminator,
    build_bm25_postings,
    split_items,
)
from cardsentry.llm.wand import InvertedIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_rows_equal, to_tuples

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("seed", range(20))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    density = rng.random((30, 1)) ** 3
    scores = (rng.random((30, 300)) < density) * (
        1 + rng.pareto(1.5, (30, 300))
    ).astype(int)
    scores[:, 0] = 1
    terms, entries = np.nonzero(scores)
    index = InvertedIndex.of(terms, entries, scores[terms, entries])
    query_term_mask = rng.random((40, 30)) < rng.random((40, 1))
    totals = query_term_mask @ scores
    threshold = int(rng.integers(1, 40))
    expected = [
        (*position, totals[tuple(position)])
        for position in np.argwhere(totals >= threshold)
    ]
    assert_rows_equal(
        index.search(*np.nonzero(query_term_mask), threshold).tolist(), expected
    )


def test_postings_contain_normalized_bm25_weights(spark):
    items = {1: [7, 7, 8], 2: [7, 9, 10, 11, 12], 3: [8]}
    items_df = spark.createDataFrame(
        list(items.items()), "item bigint, terms array<bigint>"
    )
    actual = {
        (item, term): score
        for item, _, term, score in to_tuples(build_bm25_postings(items_df))
    }
    for item, terms in items.items():
        weights = {}
        for term, term_freq in Counter(terms).items():
            doc_freq = sum(term in item_terms for item_terms in items.values())
            saturation = (
                term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / 3))
            )
            weights[term] = (
                math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
            )
        for term, weight in weights.items():
            normalized_weight = weight / sum(weights.values())
            assert actual.pop((item, term)) == pytest.approx(
                FULL_SCORE * normalized_weight, abs=1
            )
    assert not actual


@pytest.mark.parametrize(
    "shard_words", [1_000_000, 400], ids=["one shard", "several shards"]
)
def test_detects_injected_leaks_without_false_positives(spark, shard_words):
    rng = Random(5)
    sizes = [(24, 12)] * 20 + [(300, 100)]
    items = [
        (n, *(" ".join(words(rng, k)) for k in size)) for n, size in enumerate(sizes)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_words = item_texts[3].split()
    edited_words[10] = edited_words[22] = "changed"
    injected_texts = [
        item_texts[0],
        item_texts[1].upper().replace(" ", " — “\n"),
        items[2][1],
        " ".join(edited_words),
        items[4][2],
        item_texts[20],
        " ".join(sorted(item_texts[6].split())),
        " ".join(item_texts[7].split()[:7]),
    ]
    texts = [
        f"{generate_prose(rng, 9 if n else 3000)} {leak} End."
        for n, leak in enumerate(injected_texts)
    ]
    docs = make_corpus(spark, texts + [generate_prose(rng, 40) for _ in range(40)])
    decontaminator = Decontaminator(shard_words=shard_words)
    leaks_df = decontaminator.find_leaks(
        docs, spark.createDataFrame(items + items[:1], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        [
            (0, 0, 1.0, 1.0),
            (1, 1, 1.0, 1.0),
            (2, 2, 1.0, 0.0),
            (3, 3, 22 / 24, 1.0),
            (4, 4, 0.0, 1.0),
            (5, 20, 1.0, 1.0),
        ],
    )


def test_item_gets_full_score_regardless_of_passage_boundaries(spark):
    item = " ".join(f"w{n}" for n in range(65))
    docs = make_corpus(spark, ["filler " * n + item for n in range(270)])
    leaks_df = Decontaminator(min_bm25_share=1).find_leaks(
        docs, spark.createDataFrame([(1, item, None)], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "bm25_share"), [(n, 1.0) for n in range(270)]
    )


def test_benchmark_leaks_matches_substring_search(spark, medium_dir):
    items = read_table_rows(medium_dir, "benchmark")
    docs = read_table_rows(medium_dir, "documents")
    expected = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )


def test_split_items_separates_question_and_answer(spark):
    qa_pairs = [
        ("Why? Answer:", " So. Or?"),
        ("Who? Where?", " Here."),
        ("a b ", "c d e"),
        ("", ""),
    ]
    items_df = make_corpus(
        spark, [question + answer or None for question, answer in qa_pairs]
    )
    assert_rows_equal(
        split_items(items_df.toDF("item_id", "text")).drop("item_id"), qa_pairs
    )


def test_handles_edge_cases_and_empty_tables(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "item_id", "item", "_key"
    )
    too_short_items = [
        (1, None, None),
        (2, "", "!"),
        (3, "one", None),
        (4, "very same row", ""),
    ]
    items_df = spark.createDataFrame(
        [*too_short_items, (None, "a row without", "an id")], ITEMS_SCHEMA
    )
    decontaminator = Decontaminator()
    assert_rows_equal(
        decontaminator.drop_leaks(docs, items_df), docs.where("doc_id IS NOT NULL")
    )
    assert decontaminator.find_leaks(docs, items_df.limit(0)).isEmpty()
    assert decontaminator.find_leaks(make_corpus(spark, []), items_df).isEmpty()
