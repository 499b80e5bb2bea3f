"""Test the pruned license scan against a brute-force comparison and on embedded licenses."""

import re
import textwrap
from random import Random

import pytest

from cardsentry.llm import queries
from cardsentry.llm.license_scan import find_licenses
from cardsentry.llm.license_templates import TEMPLATES, Template
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    runs_python_or_shuffles,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def words(text):
    return re.findall(r"[a-z0-9]+", text.lower())


def dice(a, b):
    a, b = (set(zip(tokens, tokens[1:])) for tokens in (words(a), words(b)))
    return 2 * len(a & b) / (len(a) + len(b))


def get_longest_template(name):
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng, texts, expected = Random(9), [], []
    for template in TEMPLATES * 6:
        drop_rate = rng.choice([0, 0.05, 0.2])
        sampled = [word for word in words(template.text) if rng.random() >= drop_rate]
        extra = [
            f"extra{n}"
            for n in range(rng.choice([0, 0, len(sampled) // 2, len(sampled)]))
        ]
        texts.append(" ".join(sampled + extra))
        neg_dice, name = min((-dice(texts[-1], text), name) for name, text in TEMPLATES)
        expected.append((name, -neg_dice) if -neg_dice >= min_dice else (None, None))
    actual = find_licenses(make_corpus(spark, texts), min_dice=min_dice)
    expected = [(n, *match) for n, match in enumerate(expected)]
    assert_rows_equal(actual.select("doc_id", "license", "dice"), expected)


def test_finds_licenses_embedded_in_longer_texts(spark):
    rng = Random(1)
    cases = {
        textwrap.indent(
            f"\n\n{get_longest_template('BSD-3-Clause')}\n\n", " * ", bool
        ): ["BSD-3-Clause"],
        f"\n\n{get_longest_template('MIT').upper()}\n\n": ["MIT"],
        " Released under the MIT licence. ": ["MIT"],
        "\nLicensed under CC BY-NC 4.0\nLicensed under the Apache License, Version 2.0\n": [
            "Apache-2.0",
            "CC-BY-NC-4.0",
        ],
        " The fishing license was under the seat, and all rights of way were kept. ": [],
    }
    texts = [
        generate_prose(rng, 900) + notice + generate_prose(rng, 30) for notice in cases
    ]
    actual = (
        find_licenses(make_corpus(spark, texts))
        .orderBy("doc_id")
        .select("findings.license")
    )
    assert [row.license for row in actual.collect()] == list(cases.values())


def test_query_finds_notices_without_python_udfs_or_shuffles(spark, medium_dir):
    actual = queries.document_licenses(spark, medium_dir)
    assert not runs_python_or_shuffles(actual)
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(name for name, marker in markers.items() if marker in doc["text"]),
        )
        for doc in read_table_rows(medium_dir, "documents")
    ]
    assert_rows_equal(actual.select("doc_id", "licenses"), expected)


def test_edge_case_rows_ties_and_empty_input(spark):
    tied = [
        Template("Second", "the very same row"),
        Template("First", "twice the very same"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "license", "grams", "dice"
    )
    actual = find_licenses(docs, tied).selectExpr("doc_id", "license", "size(findings)")
    assert_rows_equal(
        actual, [(n, "First", 1) if n == 5 else (n, None, 0) for n, _ in EDGE_CASE_ROWS]
    )
    assert find_licenses(make_corpus(spark, [])).isEmpty()
    for templates in ([], [Template("Short", "word")]):
        with pytest.raises(ValueError):
            find_licenses(docs, templates)
