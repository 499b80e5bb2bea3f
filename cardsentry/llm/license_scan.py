"""Detect licences using the Dice coefficient between sets of word bigrams.

Dice is 2 |A ∩ B| / (|A| + |B|). It can reach a threshold t only if the intersection, and therefore
the smaller set, is at least t / (2 - t) times the size of the larger set. This bound gives two
filters with no false negatives. A template is a candidate only if the document contains enough of
its bigrams, and each candidate is compared only with passages of a compatible size. As a result,
most documents are never split into passages.

The scan uses only row-level Spark expressions, so it needs no shuffle or Python UDFs.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardsentry.llm.corpus import bind, with_struct_fields
from cardsentry.llm.license_templates import TEMPLATES, Template

# Maps lower-case variants of licence phrases to their canonical form.
EQUIVALENT_PHRASES = {
    "licence": "license",
    "available under": "licensed under",
    "distributed under": "licensed under",
    "released under": "licensed under",
}
_CATALOGUE_TYPE = "array<struct<license: string, grams: array<string>>>"
_FINDINGS_TYPE = "array<struct<dice: double, license: string, passage: string>>"
# Any line without letters or digits separates paragraphs, even inside a comment block.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s+"


def extract_bigrams(text: Column) -> Column:
    """Return word bigrams after normalising case, punctuation and `EQUIVALENT_PHRASES`."""
    normalized = concat_ws(
        " ", regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    )
    for variant, canonical in EQUIVALENT_PHRASES.items():
        normalized = replace(normalized, lit(variant), lit(canonical))

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda next_word, i: concat_ws(" ", words[i], next_word)
        )

    return bind(split(normalized, " "), build_bigrams)


def extract_passages(text: Column, max_paragraphs: int) -> Column:
    """Return the distinct passages: the full text, paragraph windows, lines and sentences.

    Each window contains up to `max_paragraphs` consecutive paragraphs.
    """

    def build_windows(paragraphs: Column) -> Column:
        def build_windows_at(_: Column, i: Column) -> Column:
            sizes = range(1, max_paragraphs + 1)
            return array(
                *(concat_ws("\n\n", F.slice(paragraphs, i + 1, n)) for n in sizes)
            )

        return flatten(transform(paragraphs, build_windows_at))

    segments = [
        split(text, sep) for sep in ("\n", _SENTENCE_BREAK, f"{_SENTENCE_BREAK}|\n")
    ]
    paragraph_windows = bind(split(text, _PARAGRAPH_BREAK), build_windows)
    return array_distinct(concat(array(text), paragraph_windows, *segments))


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Add the best matching `license`, its `dice` score, and all `findings`, sorted best first.

    Each passage is matched to its most similar template if the score is at least `min_dice`.
    `findings` lists each matched licence once with its `dice` and best `passage`, unless that
    passage is contained in a better match. Ties are broken by longer passage, then by licence name.
    Null, empty or unmatched text gets empty `findings` and null `license` and `dice`. Each row is
    scanned independently and in full.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    catalogue, vocabulary, max_paragraphs = _prepare_templates(
        docs.sparkSession, templates
    )
    text = coalesce("text", lit(""))
    # Subtract an epsilon so that floating-point rounding never prunes a valid match.
    min_size_ratio = min_dice / (2 - min_dice) - 1e-9

    def meets_size_bound(bigrams: Column, reference: Column) -> Column:
        return size(bigrams) >= min_size_ratio * size(reference)

    def find_candidates(known_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            overlap = array_intersect(template.grams, known_bigrams)
            return meets_size_bound(known_bigrams, template.grams) & meets_size_bound(
                overlap, template.grams
            )

        return F.filter(catalogue, is_candidate)

    def find_best_match(passage: Column, candidates: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            eligible = F.filter(
                candidates,
                lambda t: meets_size_bound(bigrams, t.grams)
                & meets_size_bound(t.grams, bigrams),
            )
            return array_min(
                transform(eligible, lambda t: _score_match(passage, bigrams, t))
            )

        return bind(array_distinct(extract_bigrams(passage)), match_bigrams)

    def build_findings(candidates: Column) -> Column:
        matches = transform(
            extract_passages(text, max_paragraphs),
            lambda p: find_best_match(p, candidates),
        )
        matches = sort_array(
            F.filter(matches, lambda match: -match.distance >= min_dice)
        )
        findings = bind(bind(matches, _best_match_per_license), _drop_subsumed_matches)
        return when(size(candidates) > 0, findings).otherwise(
            array().cast(_FINDINGS_TYPE)
        )

    known_bigrams = array_distinct(
        F.filter(extract_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    return with_struct_fields(
        docs,
        bind(
            bind(bind(known_bigrams, find_candidates), build_findings),
            _summarize_findings,
        ),
    )


def _score_match(passage: Column, bigrams: Column, template: Column) -> Column:
    """Score a passage against a template, returning a struct that sorts the best match first."""
    overlap_size = size(array_intersect(bigrams, template.grams))
    negative_dice = -2 * overlap_size / (size(bigrams) + size(template.grams))
    return struct(
        negative_dice.alias("distance"),
        (-size(bigrams)).alias("shortness"),
        template.license.alias("license"),
        passage.alias("passage"),
    )


def _best_match_per_license(matches: Column) -> Column:
    def get_best_match(license_id: Column) -> Column:
        match = element_at(
            matches, array_position(matches.license, license_id).cast("int")
        )
        return struct(-match.distance, license_id, match.passage)

    return transform(array_distinct(matches.license), get_best_match).cast(
        _FINDINGS_TYPE
    )


def _drop_subsumed_matches(findings: Column) -> Column:
    """Drop findings contained in a better match, such as BSD-2-Clause within BSD-3-Clause."""

    def is_subsumed(finding: Column, i: Column) -> Column:
        higher_ranked = F.slice(findings, 1, i)
        return exists(
            higher_ranked, lambda other: other.passage.contains(finding.passage)
        )

    return F.filter(findings, lambda finding, i: ~is_subsumed(finding, i))


def _summarize_findings(findings: Column) -> Column:
    best_match_fields = (
        get(findings, 0)[name].alias(name) for name in ("license", "dice")
    )
    return struct(*best_match_fields, findings.alias("findings"))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[Column, list[str], int]:
    """Return a constant array of templates, their bigram vocabulary and maximum paragraph count.

    Templates are normalised with the same Spark expressions as documents.
    """
    texts = lit([template.text for template in templates]).cast("array<string>")
    rows = spark.range(1, numPartitions=1).select(explode(texts).alias("text"))
    rows = rows.select(
        array_distinct(extract_bigrams(col("text"))).alias("grams"),
        size(split("text", _PARAGRAPH_BREAK)).alias("paragraphs"),
    ).collect()
    if not rows or not all(row.grams for row in rows):
        raise ValueError("there must be templates, each of at least two words")
    entries = [
        {"license": t.license, "grams": row.grams} for t, row in zip(templates, rows)
    ]
    catalogue = from_json(lit(json.dumps(entries)), _CATALOGUE_TYPE)
    vocabulary = sorted({bigram for row in rows for bigram in row.grams})
    return catalogue, vocabulary, max(row.paragraphs for row in rows)
