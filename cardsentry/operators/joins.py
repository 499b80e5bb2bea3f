"""Skew-tolerant joins. Broadcast hints are applied only to inputs of bounded size.

The library uses a plain `join` only where the join key cannot be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cardsentry.session import get_rows_per_task

# Maximum filter size for `apply_bloom_filter`, in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on the `on` columns and an optional `condition`, allowing Spark to split skewed keys.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join has its own
    shuffles. It skips the optimization if one side is already partitioned by the join key (e.g. an
    aggregated dimension) or a downstream aggregation relies on the join's partitioning. Also
    joining on the key's hash prevents both cases, at negligible cost for broadcast joins.
    """
    key_aliases = {
        key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    left_keys = ", ".join(key_aliases)
    right_keys = ", ".join(key_aliases.values())
    key_predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    join_condition = expr(
        " AND ".join([f"hash({left_keys}) = hash({right_keys})", *key_predicates])
    )
    if condition is not None:
        join_condition &= condition
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def hint_hash_join(dimension: DataFrame, max_rows: int) -> DataFrame:
    """Hint a hash join on `dimension`, which must have unique keys and at most `max_rows` rows.

    The much larger probe side is then streamed, whereas a sort-merge join would sort it in each
    task's memory. The dimension is broadcast if it fits in one task and the session allows it.
    """
    spark = dimension.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    is_small = max_rows <= get_rows_per_task(spark)
    return dimension.hint(
        "broadcast" if broadcast_enabled and is_small else "shuffle_hash"
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with no null-safe match in `other` on `columns` (default: all columns)."""
    join_key = struct(*(columns or rows.columns)).alias("_values")
    existing_keys = other.select(join_key).distinct()
    return lookup(
        rows.select("*", join_key), existing_keys, "_values", "left_anti"
    ).drop("_values")


def apply_bloom_filter(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Drop most of the rows whose `keys` are not in `other`, without shuffling `rows`.

    Uses a broadcast Bloom filter of bounded size to prefilter an exact join. There are no false
    negatives. A false-positive key keeps all its rows, and the false-positive rate grows with the
    number of keys in `other`. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright("_digest", 6 * _BITS_PER_KEY), _FILTER_WORDS)
    bit_positions = (
        f"int(shiftright(_digest, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    by_word = other.select(key_hash.alias("_digest")).groupBy(word_index.alias("_word"))
    bloom_filter = broadcast(by_word.agg(bit_or(bitmask).alias("_bits")))
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    # With an inner join here, the optimizer would push a later semi join below it.
    return (
        rows.withColumn("_digest", key_hash)
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_digest")
    )
