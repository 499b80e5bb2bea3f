"""Build word shingle sets and compute statistics on private tokens (those unique to one set)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, conv, count, expr, left, lit

from cardsentry.llm import arrays
from cardsentry.llm.corpus import annotate, iter_text_chunks

# Number of smallest tokens per set that are tracked individually in the private-token bitmask.
MIN_TOKENS = 32
# Length of the hex digest prefix used as a set's ID, short enough to fit in a 64-bit integer.
_OWNER_DIGITS = 15


@dataclass(frozen=True)
class Shingler:
    """Converts text to a set of tokens: the 64-bit hashes of its word n-grams of size `width`.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than
    `width` words yields a single shingle. Null text or text without words yields an empty set.
    """

    width: int

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct tokens in ascending order."""
        for chunk in iter_text_chunks(texts):
            text_bytes = arrays.to_utf8_bytes(pc.ascii_lower(chunk))
            word_hashes = arrays.hash_words(
                text_bytes, arrays.is_non_whitespace(text_bytes.values)
            )
            for row, tokens in zip(
                word_hashes.rows(), arrays.hash_ngrams(word_hashes, self.width).rows()
            ):
                is_short = 0 < len(row) < self.width
                yield (
                    arrays.hash_sequences(row, len(row))
                    if is_short
                    else arrays.distinct(tokens)
                )

    def describe(self, docs: DataFrame) -> DataFrame:
        """Add each set's size (`n_shingles`), 128-bit `digest` and XOR of its tokens (`parity`)."""

        def compute_set_stats(texts: pa.StringArray) -> list:
            token_sets = list(self.sets(texts))
            stat_funcs = len, xxhash.xxh3_128_hexdigest, np.bitwise_xor.reduce
            return [list(map(func, token_sets)) for func in stat_funcs]

        return annotate(
            docs, compute_set_stats, "n_shingles bigint, digest string, parity bigint"
        )

    def with_private_tokens(
        self, shingle_sets: DataFrame, docs: DataFrame, sample_fraction: float = 1
    ) -> DataFrame:
        """Add statistics for each `digest` on the tokens that occur in no other set in `docs`.

        Adds their count (`private`), their XOR (`private_parity`) and a bitmask (`private_places`)
        whose bit n is set if the n-th smallest token is private. Only the lowest `sample_fraction`
        of the hash range is sampled. Every set emits all its tokens in that range, so there are no
        false positives.
        """
        max_sampled_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

        def sample_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in (
                chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
            ):
                token_sets = list(self.sets(texts))
                set_ids = [
                    int(xxhash.xxh3_128_hexdigest(s)[:_OWNER_DIGITS], 16)
                    for s in token_sets
                ]
                samples = [
                    tokens[: tokens.searchsorted(max_sampled_hash, "right")]
                    for tokens in token_sets
                ]
                sizes = np.array([len(sample) for sample in samples])
                ranks = np.minimum(arrays.concat_ranges(0, sizes), MIN_TOKENS).astype(
                    np.int32
                )
                columns = [np.concatenate(samples), np.repeat(set_ids, sizes), ranks]
                yield pa.record_batch(columns, ["token", "owner", "place"])

        tokens = docs.select("text").mapInArrow(
            sample_tokens, "token bigint, owner bigint, place int"
        )
        token_stats = tokens.groupBy("token").agg(
            F.min("owner"), F.max("owner"), F.min("place")
        )
        private_tokens = token_stats.toDF(
            "token", "owner", "last_owner", "place"
        ).where("owner = last_owner")
        private_tokens = private_tokens.groupBy("owner").agg(
            count("*").alias("private"),
            bit_xor("token").alias("private_parity"),
            expr("bit_or(shiftleft(1L, place)) AS private_places"),
        )
        set_id = conv(left("digest", lit(_OWNER_DIGITS)), 16, 10).cast("bigint")
        joined = shingle_sets.withColumn("owner", set_id).join(
            private_tokens, "owner", "left"
        )
        return joined.fillna(0, private_tokens.columns).drop("owner")
