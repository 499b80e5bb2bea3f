"""Tests for the Jaccard similarity join against a brute-force, all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pytest

from cardsentry.llm import queries, sql
from cardsentry.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_rows_equal, settings


def reference_shingles(text, width):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_join(rows, width, threshold):
    shingles = [reference_shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees[a] += 1
            degrees[b] += 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, shingles), component_ids, degrees)
    )


def generate_document_clusters(rng):
    """Generate edit chains and trees, duplicates, short texts and unrelated texts sharing a passage."""
    texts, shared_passage = [], words(rng, 40)
    for size in (3, 6, 12, 30, 60, 60, 150):
        cluster = [words(rng, size)]
        for step in range(30):
            text = list(cluster[-1] if size == 60 else rng.choice(cluster))
            position = rng.randrange(len(text) + 1)
            text[position : position + step % 2] = words(rng, rng.randrange(3))
            cluster.append(text)
        texts += cluster
    texts += [words(rng, rng.randrange(30)) + shared_passage for _ in range(60)]
    texts += [words(rng, rng.randrange(9), vocabulary=3) for _ in range(60)]
    for suffix_length in (1, 5, 8, 30):
        # Variants that are connected directly, only through the base text, or not at all.
        base_text = words(rng, 50)
        suffixes = (
            [f"{suffix_length}-{n}-{k}" for k in range(suffix_length)]
            for n in (0, 1, 1, 2)
        )
        texts += [base_text, *(base_text + suffix for suffix in suffixes)]
    texts += texts[100:101] * 120
    rng.shuffle(texts)
    return [
        rng.choice([str.upper, str])(rng.choice(" \n\t").join(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(4, 0.85, group_sets=3),
        JaccardJoin(2, 0.3, group_tokens=100),
    ],
    ids=["usual", "tiny groups", "low threshold"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = (
        list(enumerate(generate_document_clusters(Random(join.width)), 100))
        + EDGE_CASE_ROWS
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = join.components(make_corpus(spark, rows))
        assert_rows_equal(
            components_df, brute_force_join(rows, join.width, join.threshold)
        )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 3))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += ["É b", "é B", "é\u00a0b", "é b"]
    components_df = JaccardJoin(4, 0.85).components(make_corpus(spark, texts))
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        list(enumerate([0, 0, 2, 3, 4, 5, 6, 5])),
    )


def test_large_near_duplicate_cluster_is_compared_via_few_representatives(spark):
    base_words = [f"w{n}" for n in range(120)]
    texts = [
        " ".join([*base_words[: n % 120], f"edit{n}", *base_words[n % 120 :]])
        for n in range(3000)
    ]
    group_sizes = []

    class JaccardJoinSpy(JaccardJoin):
        def _open(self, groups, pairs):
            group_sizes.extend(len(group.names) for group in groups.collect())
            return super()._open(groups, pairs)

    components_df = JaccardJoinSpy().components(make_corpus(spark, texts))
    assert_rows_equal(
        components_df.groupBy("component_id", "n_links").count(), [(0, 2999, 3000)]
    )
    assert sum(group_sizes) == 120 and len(group_sizes) <= 3


def test_similar_documents_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create("documents")
    assert_rows_equal(
        queries.similar_documents(spark, medium_dir),
        connection.sql(sql.SIMILAR_DOCUMENTS),
    )


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicates = [(None, "ONE"), (20, "one"), (0, "an id  with two texts."), (21, "")]
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + duplicates), "key", "digest", "component_id"
    )
    dropped_rows = [(None, "ONE"), (20, "one"), (6, "An id with two texts.")]
    expected = [
        (*row, *["mine"] * 4)
        for row in {*EDGE_CASE_ROWS, *duplicates}
        if row not in dropped_rows
    ]
    assert_rows_equal(JaccardJoin().deduplicate(docs), expected)


def test_handles_empty_corpus_and_rejects_invalid_threshold(spark):
    assert JaccardJoin().components(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
