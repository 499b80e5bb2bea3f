"""Exact token counts for every prefix of a text, with lookup and truncation helpers.

Truncating the token sequence is not equivalent to truncating the text: a token boundary may fall
inside a character, and a longer prefix can encode to fewer tokens than a shorter one. A table of
prefix token counts (see `byte_pairs`) gives exact results by lookup, without re-encoding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, left, size, transform, when

from cardsentry.llm.byte_pairs import BytePairs
from cardsentry.llm.corpus import annotate


def count_tokens(
    docs: DataFrame, vocab_path: str, budget: int, keep_table: bool = False
) -> DataFrame:
    """Add `n_tokens`, plus `fit_chars` and `fit_tokens` for the longest prefix within `budget`.

    `vocab_path` points to a byte-level BPE file, which is only read on the driver. If `keep_table`
    is set, also add `prefix_tokens`: the token counts of the first 0, 1, 2, ... code points, which
    can be stored and queried with the functions below. Null is treated as empty text (zero tokens).
    Each row is tokenized independently and in full.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    encoder = BytePairs.load(vocab_path)

    def count_batch(texts: pa.StringArray) -> list:
        prefix_counts = encoder.prefix_counts(texts)
        fit_indices = np.flatnonzero(prefix_counts.values <= budget)
        longest_fit = fit_indices[
            np.searchsorted(fit_indices, prefix_counts.offsets[1:]) - 1
        ]
        totals = prefix_counts.values[prefix_counts.offsets[1:] - 1]
        columns = [
            totals,
            longest_fit - prefix_counts.offsets[:-1],
            prefix_counts.values[longest_fit],
        ]
        return [*columns, prefix_counts.to_arrow()] if keep_table else columns

    schema = "n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    schema += ", prefix_tokens array<int>" if keep_table else ""
    return annotate(docs, count_batch, schema, max_bytes=2 << 20)


def count_prefix_tokens(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` code points, clamped to the end of the text."""
    return get(prefix_counts, least(n_chars, size(prefix_counts) - 1).cast("int"))


def max_prefix_length(prefix_counts: Column, budget: Column) -> Column:
    """Return the maximum code points that fit in `budget` tokens, or null for a negative budget."""
    return array_max(
        transform(prefix_counts, lambda count, n_chars: when(count <= budget, n_chars))
    )


def truncate(text: Column, prefix_counts: Column, budget: Column) -> Column:
    """Return the longest prefix of `text` that encodes to at most `budget` tokens."""
    return left(text, max_prefix_length(prefix_counts, budget))
