"""Rule-based cleaning: remove lines that fail a rule, then reject documents that lose too much text.

Cleaning uses only row-level Spark expressions, so it needs no shuffle or Python UDFs.
Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsentry.llm.corpus import bind, make_unique_column_name, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_RULES = ("boilerplate", "navigation", "punctuation")
# Lower-case phrases found in consent banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Lower-case navigation menu labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
MENU_SEPARATORS = ("|", "»", "›", "•", "·", " > ")
_MAX_LABEL_WORDS = max(len(label.split()) for label in MENU_LABELS)
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*\s*$"""
_TERMINAL_PUNCTUATION_PATTERN = r"[.!?。！？؟।]"
_NOISE_PATTERN = r"[!#$%&*=@^~]{2,}"


def split_words(line: Column) -> Column:
    """Split a line into words. Splitting on a literal space is much faster than regex matching."""
    for control_char in "\t\x0b\x0c\r":
        line = replace(line, lit(control_char), lit(" "))
    return array_remove(split(line, " "), "")


def _hash_trigrams(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high 32 bits and the index in the low 32."""

    def encode_trigram(word: Column, i: Column) -> Column:
        return shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) + i

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, encode_trigram))


def _filter_adjacent_duplicates(
    sorted_array: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Keep only the elements of a sorted array that match an adjacent element."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return are_equal(element, get(sorted_array, i - 1)) | are_equal(
            element, get(sorted_array, i + 1)
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so only trigrams with a duplicate hash are compared
    as strings.
    """

    def decode_trigram(key: Column) -> Column:
        i = key.bitwiseAND(2**32 - 1).cast("int")
        trigram = concat_ws(" ", words[i], words[i + 1], words[i + 2])
        return struct(trigram.alias("run"), i.alias("at"))

    candidates = _filter_adjacent_duplicates(
        trigram_keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    trigrams = sort_array(transform(candidates, decode_trigram))
    starts = bind(
        trigrams,
        lambda sorted_trigrams: _filter_adjacent_duplicates(
            sorted_trigrams, lambda a, b: a["run"] == b["run"]
        ),
    )["at"]
    covered_indices = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
    return size(array_distinct(covered_indices))


@dataclass(frozen=True)
class LineCleaner:
    """Text cleaner with configurable thresholds. Lines are counted under the first rule they fail.

    * boilerplate: the line contains one of `phrases` and has at most `boilerplate_words` words.
    * navigation: the line is a menu label, or has separators between items of at most
      `menu_item_words` words.
    * punctuation: the line has at least one run of symbols per `words_per_noise` words, or is not
      prose. A line is prose if it ends a sentence, or contains terminal punctuation and has at
      least `prose_words` words.

    A document fails the base checks if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them are in repeated trigrams. Otherwise it is kept unless the removed
    lines account for more than `max_lost_percent` of its non-whitespace characters.
    """

    phrases: Sequence[str] = BOILERPLATE_PHRASES
    boilerplate_words: int = 30
    menu_item_words: int = 3
    words_per_noise: int = 5
    prose_words: int = 10
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics for the original `text`, a `kept` flag, and `clean_text`.

        The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
        duplicate an earlier line), `n_repeat_words`, `base_failed`, `lost_chars`, and a count per
        rule, such as `n_navigation_lines`. Blank lines are preserved. Null is treated as empty
        text, which has all counts 0 and fails. Each row is evaluated independently.
        """
        text = coalesce("text", lit(""))
        # Use temporary columns so these arrays are computed once and sorted by generated code.
        lines_col, words_col, trigrams_col = temp_cols = [
            make_unique_column_name(docs, n) for n in ("lines", "words", "runs")
        ]
        docs = docs.withColumn(
            lines_col, transform(split(text, "\n"), self._judge_line)
        )
        docs = docs.withColumn(words_col, flatten(col(lines_col)["words"]))
        docs = docs.withColumn(trigrams_col, _hash_trigrams(col(words_col)))
        metrics = self._measure(text, *map(col, temp_cols))
        exceeds_repeat_limit = 100 * col(
            "n_repeat_words"
        ) > self.max_repeat_percent * col("n_words")
        base_failed = (col("n_words") < self.min_words) | exceeds_repeat_limit
        exceeds_loss_limit = 100 * col("lost_chars") > self.max_lost_percent * col(
            "word_chars"
        )
        flags = {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_loss_limit}
        return with_struct_fields(docs, metrics).drop(*temp_cols).withColumns(flags)

    def _judge_line(self, line: Column) -> Column:
        def build_line_struct(words: Column) -> Column:
            return struct(
                line.alias("line"),
                words.alias("words"),
                length(concat_ws("", words)).alias("chars"),
                self._failure(line, size(words)).alias("failure"),
            )

        return bind(split_words(line), build_line_struct)

    def _failure(self, line: Column, n_words: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it passes."""

        def has_boilerplate_phrase(lower_line: Column) -> Column:
            return reduce(
                operator.or_, map(lower_line.contains, self.phrases), lit(False)
            )

        label = when(n_words <= _MAX_LABEL_WORDS, lower(btrim(line, lit(" \t\r"))))
        n_separators = sum(
            when(line.contains(sep), regexp_count(line, lit(rf"\Q{sep}\E"))).otherwise(
                0
            )
            for sep in MENU_SEPARATORS
        )
        is_menu = n_separators >= greatest(
            (n_words + 1) / (self.menu_item_words + 1) - 1, lit(1)
        )
        is_noisy = (
            regexp_count(line, lit(_NOISE_PATTERN)) * self.words_per_noise >= n_words
        )
        is_prose = (n_words >= self.prose_words) & line.rlike(
            _TERMINAL_PUNCTUATION_PATTERN
        ) | line.rlike(_SENTENCE_END_PATTERN)
        is_boilerplate = (n_words <= self.boilerplate_words) & bind(
            lower(line), has_boilerplate_phrase
        )
        return (
            when(n_words == 0, None)
            .when(is_boilerplate, "boilerplate")
            .when(is_menu | label.isin(*MENU_LABELS), "navigation")
            .when(is_noisy | ~is_prose, "punctuation")
        )

    @staticmethod
    def _measure(
        text: Column, lines: Column, words: Column, trigram_keys: Column
    ) -> Column:
        def filter_lines(predicate) -> Column:
            return F.filter(lines, predicate)

        def sum_chars(selected_lines: Column) -> Column:
            return aggregate(selected_lines["chars"], lit(0), lambda acc, x: acc + x)

        def count_failures(rule: str) -> Column:
            return size(filter_lines(lambda line: line["failure"] == rule))

        non_blank_lines = filter_lines(lambda line: line["chars"] > 0)["line"]
        counts = {
            "n_words": size(words),
            "word_chars": sum_chars(lines),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
            "n_repeat_words": _count_repeated_words(words, trigram_keys),
            "lost_chars": sum_chars(
                filter_lines(lambda line: line["failure"].isNotNull())
            ),
            **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        }
        valid_lines = filter_lines(lambda line: line["failure"].isNull())["line"]
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            concat_ws("\n", valid_lines).alias("clean_text"),
        )
