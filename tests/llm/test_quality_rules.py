"""Test quality metrics against a Python reference, and line rules on hand-written examples."""

import re
from collections import Counter
from random import Random

from cardsentry.llm import queries
from cardsentry.llm.quality_rules import LINE_RULES, LineCleaner
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    runs_python_or_shuffles,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def make_sentence(n_words, prefix="w"):
    """Build a sentence of distinct four-character words, the last ending in a period."""
    return " ".join(f"{prefix}{n:03}" for n in range(n_words))[:-1] + "."


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    assert not runs_python_or_shuffles(verdicts)
    docs = read_table_rows(medium_dir, "documents")
    expected = [(doc["doc_id"], *reference_metrics(doc["text"])) for doc in docs]
    assert_rows_equal(verdicts.select("doc_id", *METRIC_COLUMNS), expected)

    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    evaluated = [
        row
        for row in verdicts.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in evaluated) > 0.98 * len(
        evaluated
    )


def test_metrics_match_reference_on_edge_case_and_random_rows(spark):
    rng = Random(8)
    fragments = [
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "😀",
        "\u00a0",
        "\x0b",
        "\x1c",
        "|",
        "<#",
    ]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200))
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100), (99, "la " * 100_000)]
    cleaned = LineCleaner().clean(
        with_conflicting_columns(make_corpus(spark, rows), "n_words", "kept", "line")
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert_rows_equal(cleaned.select("doc_id", *METRIC_COLUMNS), expected)
    assert cleaned.where("base_failed AND kept OR kept IS NULL").isEmpty()
    assert LineCleaner().clean(make_corpus(spark, [])).isEmpty()


def test_removed_lines_are_counted_under_first_failing_rule(spark):
    rule_by_line = {
        "A plain sentence stays.": None,
        'So does "a quoted one!" ': None,
        "This one is cut off. It is long enough to count as prose all": None,
        "The filter a | b is explained at length in this one sentence.": None,
        "": None,
        "This site uses COOKIES | Accept": "boilerplate",
        "Home | About the firm | Contact.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "  Read more\r": "navigation",
        "a heading without a stop": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
    }
    cleaned = LineCleaner().clean(
        make_corpus(spark, [f"First.\n{line}\nLast." for line in rule_by_line])
    )
    expected = [
        (
            "First.\nLast." if rule else f"First.\n{line}\nLast.",
            *(rule == r for r in LINE_RULES),
        )
        for line, rule in rule_by_line.items()
    ]
    assert_rows_equal(
        cleaned.select("clean_text", *(f"n_{r}_lines" for r in LINE_RULES)), expected
    )


def test_documents_at_threshold_boundaries(spark):
    def make_menu(n_words):
        return make_sentence(n_words, "m").replace(".", "x")

    texts = [
        make_sentence(49),
        make_sentence(50),
        *(f"{make_sentence(60)}\n{make_menu(n)}" for n in (40, 41)),
    ]
    verdicts = (
        LineCleaner()
        .clean(make_corpus(spark, texts))
        .select("doc_id", "base_failed", "kept")
    )
    assert_rows_equal(
        verdicts,
        [(0, True, False), (1, False, True), (2, False, True), (3, False, False)],
    )
