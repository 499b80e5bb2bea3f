"""Skew-aware ordered window operations that split hot keys across tasks.

`Window.partitionBy(key)` sends all rows of a key to one task, and a corporate card can account for
a third of all transactions. A `Sequencer` samples the input once, splits each hot key into
consecutive slices and partitions windows by key and slice. The context a slice needs from the rest
of its key is small (a few rows, one maximum, or per-second totals); it is reduced before the
shuffle and replicated to the slice. Results are exact for any slice boundaries: the sample only
affects load balancing. Without hot keys, every method falls back to a plain window.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    from_json,
    get,
    getbit,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cardsentry.functions.times import add_seconds
from cardsentry.operators.copies import SAMPLED_ROWS, get_min_slice_rows
from cardsentry.session import (
    materialize,
    get_shuffle_partitions,
    estimate_num_partitions,
)

SLICES_PER_TASK = 8
MAX_SLICES = 100_000

_INDEX_CUTS = 127
_BITS_PER_HOT_KEY = 16
_MIN_HOT_FILTER_WORDS = 64
_SLICE_COLUMN = "_slice"
_BORROWED_COLUMN = "_borrowed"

Step = Callable[[DataFrame], DataFrame]


class _BoundarySearch(NamedTuple):
    """Binary search for a row's search key, `place`, among sorted slice boundaries.

    `part` extracts a value from a boundary, and `is_passed` compares it with the search key.
    """

    place: Column
    is_passed: Callable[[Column, Column], Column] = operator.lt
    part: Callable[[Column], Column] = lambda boundary: boundary

    def advance(
        self, df: DataFrame, output_col: str, boundaries: Column, max_size: int
    ) -> DataFrame:
        """Advance `output_col` from 0 to the number of `boundaries` that satisfy `is_passed`.

        `boundaries` is an array of at most `max_size` elements. Nulls are preserved. Each step of
        the binary search is a projection, since Spark generates code for projections but only
        interprets a loop in a lambda.
        """
        offset = col(output_col)
        size = F.size(boundaries)
        for bit in reversed(range(max_size.bit_length())):
            probe = offset + (2**bit - 1)
            is_passed = (probe < size) & self.is_passed(
                self.part(get(boundaries, probe)), self.place
            )
            df = df.withColumn(output_col, when(is_passed, probe + 1).otherwise(offset))
        # The optimizer inlines projections into later filters and join keys, which would multiply
        # the expression size with every step. A generator acts as an optimization barrier.
        return df.withColumn(output_col, explode(array(offset)))


class _HashFilter(NamedTuple):
    """A bitset of hashes with no false negatives and a false positive rate of at most 1/16.

    It is a single literal, whereas an `IN` list makes Spark analyse an expression for each hash.
    """

    words: Column
    n_words: int

    @classmethod
    def of(cls, hashes: Sequence[int]) -> "_HashFilter":
        words = [0] * max(
            math.ceil(len(hashes) * _BITS_PER_HOT_KEY / 32), _MIN_HOT_FILTER_WORDS
        )
        for key_hash in hashes:
            words[(key_hash >> 5) % len(words)] |= 1 << (key_hash & 31)
        return cls(from_json(lit(str(words)), "array<bigint>"), len(words))

    def holds(self, key_hash: Column) -> Column:
        word = get(self.words, pmod(shiftright(key_hash, 5), self.n_words).cast("int"))
        return getbit(word, key_hash.bitwiseAND(31).cast("int")) == 1


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries for hot keys, stored as sorted (key hash, order columns) structs.

    Slice size scales with the data, so the boundary count never goes far above `MAX_SLICES`. Large
    literals are slow to plan and to send to tasks, so the literal `index` holds only each page's
    last boundary; the `pages` are broadcast. A false positive in the `hot` filter has no boundary,
    so that key stays in one slice. `has_pile` is true if some group of rows with the same key and
    order values exceeds the slice size.
    """

    index: Column
    n_pages: int
    page_size: int
    pages: DataFrame | None
    hot: _HashFilter
    has_pile: bool

    @classmethod
    def of(
        cls,
        sample_df: DataFrame,
        boundaries: list[str],
        hot_hashes: list[int],
        has_duplicate_skew: bool,
    ):
        """Build the paged index from `boundaries`, which are JSON-encoded rows of `sample_df`."""
        array_type = ArrayType(sample_df.schema)
        page_size = math.ceil(len(boundaries) / _INDEX_CUTS)
        index = from_json(
            lit(f"[{','.join(boundaries[page_size - 1 :: page_size])}]"), array_type
        )
        pages_df = None
        if page_size > 1:
            pages_json = [
                f"[{','.join(boundaries[i : i + page_size - 1])}]"
                for i in range(0, len(boundaries), page_size)
            ]
            table = pa.table({"_page": range(len(pages_json)), "_cuts": pages_json})
            pages_df = sample_df.sparkSession.createDataFrame(table)
            pages_df = materialize(
                pages_df.withColumn("_cuts", from_json("_cuts", array_type))
            )
        return cls(
            index,
            len(boundaries) // page_size,
            page_size,
            pages_df,
            _HashFilter.of(hot_hashes),
            has_duplicate_skew,
        )

    def with_passed(
        self, df: DataFrame, output_col: str, search: _BoundarySearch, is_hot: Column
    ) -> DataFrame:
        """Add the number of boundaries preceding each row as `output_col`; 0 unless `is_hot`."""
        key_type = df.select(search.part(self.index[0])).schema[0].dataType
        search_cols = {"_page": when(is_hot, 0), "_sought": search.place.cast(key_type)}
        df = df.withColumns(search_cols)
        search = search._replace(place=col("_sought"))
        df = search.advance(df, "_page", self.index, self.n_pages)
        offset = col("_page")
        if self.pages is not None:
            # Left join: if the last page is full, rows beyond it have no matching page.
            df = df.join(broadcast(self.pages), "_page", "left").withColumn(
                "_at", lit(0)
            )
            df = search.advance(df, "_at", col("_cuts"), self.page_size - 1)
            offset = offset * self.page_size + col("_at")
        result_df = df.withColumn(output_col, coalesce(offset, lit(0)))
        return result_df.drop(*search_cols, "_cuts", "_at")


@dataclass(frozen=True)
class Sequencer:
    """Window operations partitioned by `keys` and sorted ascending by `order`.

    Results may include an internal slice column, which lets chained calls share one shuffle.
    `Sequencer(keys, order)` splits no keys and suits groups of a known bounded size; use `fit`
    otherwise. `tasks`, if given, sets the number of partitions for the windows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None = None
    tasks: int | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequencer":
        """Detect hot keys in `df` and compute their slice boundaries from a bounded sample.

        The result works for any DataFrame with these columns, so fit on the cheapest one to scan.
        """
        spark = df.sparkSession
        row_count = df.count()
        n_partitions = estimate_num_partitions(spark, row_count)
        n_slices = min(
            SLICES_PER_TASK * (n_partitions or get_shuffle_partitions(spark)),
            MAX_SLICES,
        )
        rows_per_slice = max(get_min_slice_rows(spark), row_count // n_slices)
        if row_count <= rows_per_slice:
            return cls(keys, order, tasks=n_partitions)

        stride = min(SAMPLED_ROWS, rows_per_slice)
        sample_df = df.select(xxhash64(*keys).alias("_key"), *order).sample(
            stride / rows_per_slice, 1
        )
        row_number = F.row_number().over(Window.partitionBy("_key").orderBy(*order))
        split_points = sort_array(collect_set(struct("_key", *order)))
        split_points_json = F.transform(split_points, lambda point: to_json(point))
        boundaries, hot_hashes, n_candidates = (
            sample_df.withColumn("_ends_slice", row_number % stride == 0)
            .where("_ends_slice")
            .agg(split_points_json, collect_set("_key"), count("*"))
            .first()
        )
        if not boundaries:
            return cls(keys, order, tasks=n_partitions)
        has_duplicate_skew = n_candidates > len(boundaries)
        return cls(
            keys,
            order,
            _SliceBoundaries.of(sample_df, boundaries, hot_hashes, has_duplicate_skew),
            n_partitions,
        )

    def without_piles(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` if the sample showed skew from duplicates, which slicing can't split."""
        return df.distinct() if self.cuts is not None and self.cuts.has_pile else df

    def may_be_hot(self) -> Column:
        """Return a predicate that matches all split keys, with a few false positives."""
        return lit(False) if self.cuts is None else self._is_hot

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by key, slice and any `extra_keys`."""
        return Window.partitionBy(*self._groups, *extra_keys).orderBy(*self.order)

    def with_previous(
        self,
        df: DataFrame,
        columns: Sequence[str],
        depth: int = 1,
        drop_copies: bool = False,
        enrich: Step | None = None,
    ) -> DataFrame:
        """Add structs `prev1` to `prev<depth>` with `columns` of the key's preceding rows.

        Where there is no such row, all fields are null. `drop_copies` deduplicates on the key and
        order columns. `enrich` is a row-wise transform that may add some of `columns`. It runs
        once, whereas the plan of `df` is evaluated a second time for the hot keys.
        """
        build_context = partial(self._edges, depth=depth, drop_copies=drop_copies)
        combined_df = self._with_borrowed(df, build_context, drop_copies, enrich)
        window = self.window()
        # A struct of lags, unlike a lagged struct, lets Spark prune unused fields.
        lag_cols = {
            f"prev{n}": struct(
                *(lag(name, n).over(window).alias(name) for name in columns)
            )
            for n in range(1, depth + 1)
        }
        return self._own(combined_df.withColumns(lag_cols))

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a struct `next` with `columns` of the key's following row."""
        combined_df = self._with_borrowed(df, partial(self._edges, backwards=True))
        return self._own(
            combined_df.withColumn("next", lead(struct(*columns)).over(self.window()))
        )

    def with_earlier_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of `value` over the key's preceding rows as `output_col`."""
        df = self._sliced(df)
        local_max = F.max(value).over(
            self.window().rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.cuts is None:
            return self._dealt(df).withColumn(output_col, local_max)

        join_key = struct(*self._groups)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        prefix_max = F.max("_max").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_max_df = (
            df.where(self._is_hot)
            .groupBy(*self._groups)
            .agg(F.max(value).alias("_max"))
            .select(join_key.alias("_group"), prefix_max.alias("_carried"))
            .where("_carried IS NOT NULL")
        )
        # A key's first slice has no prefix maximum, so at most one row per boundary is broadcast.
        joined_df = self._dealt(df).join(
            broadcast(prefix_max_df), join_key == col("_group"), "left"
        )
        return joined_df.withColumn(output_col, greatest(local_max, "_carried")).drop(
            "_group", "_carried"
        )

    def over_recent_past(
        self,
        df: DataFrame,
        lookback_s: int,
        measures: Sequence[str],
        transform: Step,
        by: Sequence[str] = (),
        drop_copies: bool = False,
    ) -> DataFrame:
        """Apply `transform` to add `window()` columns that look back at most `lookback_s` seconds.

        The first order column is the timestamp. `transform` sees the key's other slices as one row
        per second and value of `by`, with `measures` summed and other columns null; this includes
        later rows in a slice's last second. The preceding row's timestamp is always available,
        even outside the lookback period.
        """

        def build_context(hot_df: DataFrame) -> DataFrame:
            latest_df = self._edges(hot_df.select(*self._groups, *self.order, *by))
            input_df = self._dealt(hot_df).distinct() if drop_copies else hot_df
            totals_df = self._recent_totals(input_df, lookback_s, measures, by)
            return totals_df.unionByName(latest_df, allowMissingColumns=True)

        return self._own(transform(self._with_borrowed(df, build_context, drop_copies)))

    def join(self, df: DataFrame, dim_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join sequenced rows to a dimension on the keys, without shuffling or sorting them again.

        Dimension rows for a hot key are replicated once per slice.
        """
        if self.cuts is not None:
            key_hash = self._hash
            dim_df = self._with_slices(
                dim_df, lambda boundary: boundary["_key"], key_hash, key_hash
            )
            dim_df = dim_df.withColumn(_SLICE_COLUMN, explode("_slices")).drop(
                "_slices"
            )
        return self._sliced(df).join(dim_df.hint("merge"), self._groups, how)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys] if self.cuts is None else [*self.keys, _SLICE_COLUMN]

    @property
    def _hash(self) -> Column:
        return xxhash64(*self.keys)

    @cached_property
    def _is_hot(self) -> Column:
        return self.cuts.hot.holds(self._hash)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice if `tasks` is set. Spark skips a redundant shuffle."""
        return df.repartition(self.tasks, *self._groups) if self.tasks else df

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID that increases with the sort order within its key."""
        if self.cuts is None or _SLICE_COLUMN in df.columns:
            return df
        search_key = struct(self._hash.alias("_key"), *self.order)
        return self.cuts.with_passed(
            df, _SLICE_COLUMN, _BoundarySearch(search_key), self._is_hot
        )

    def _with_slices(
        self,
        df: DataFrame,
        key_func: Callable[[Column], Column],
        start: Column,
        end: Column,
    ) -> DataFrame:
        """Add the slice IDs from `start` to `end` as `_slices`, comparing on `key_func(boundary)`."""
        start_search = _BoundarySearch(start, operator.lt, key_func)
        end_search = _BoundarySearch(end, operator.le, key_func)
        df = self.cuts.with_passed(df, "_from", start_search, self._is_hot)
        df = self.cuts.with_passed(df, "_to", end_search, self._is_hot)
        return df.withColumn("_slices", sequence("_from", "_to")).drop("_from", "_to")

    def _with_borrowed(
        self,
        df: DataFrame,
        build_context: Step,
        drop_copies: bool = False,
        enrich: Step | None = None,
    ) -> DataFrame:
        """Assign slices and add the cross-slice rows that `build_context` derives from hot keys."""
        if self.cuts is not None:
            df = self._sliced(df)
            context_df = build_context(df.where(self._is_hot)).withColumn(
                _BORROWED_COLUMN, lit(True)
            )
            df = df.unionByName(context_df, allowMissingColumns=True)
        if enrich is not None:
            df = enrich(df)
        df = self._dealt(df)
        if not drop_copies:
            return df
        conditions = [
            lag(name).over(self.window()).eqNullSafe(col(name)) for name in self.order
        ]
        if self.cuts is not None:
            conditions.append(col(_BORROWED_COLUMN).isNull())
        flagged_df = df.withColumn("_is_copy", reduce(operator.and_, conditions))
        return flagged_df.where("NOT _is_copy").drop("_is_copy")

    def _own(self, combined_df: DataFrame) -> DataFrame:
        if self.cuts is None:
            return combined_df
        return combined_df.where(col(_BORROWED_COLUMN).isNull()).drop(_BORROWED_COLUMN)

    def _edges(
        self,
        hot_df: DataFrame,
        depth: int = 1,
        backwards: bool = False,
        drop_copies: bool = False,
    ) -> DataFrame:
        """Replicate each slice's last `depth` rows to the slices that start within `depth` rows."""
        scan_order, reverse_order = (desc, asc) if backwards else (asc, desc)
        edge_window = Window.partitionBy(*self._groups).orderBy(
            *map(reverse_order, self.order)
        )
        rank = (dense_rank() if drop_copies else F.row_number()).over(edge_window)
        # Spark also applies this limit map-side, so only the edge rows are shuffled.
        edges_df = (
            hot_df.withColumn("_place", rank).where(col("_place") <= depth).distinct()
        )

        key_window = Window.partitionBy(*self.keys).orderBy(
            *map(scan_order, self.order)
        )
        target_slices = collect_set(_SLICE_COLUMN).over(
            key_window.rowsBetween(1, depth)
        )
        return (
            edges_df.withColumn(
                "_borrowers", array_remove(target_slices, col(_SLICE_COLUMN))
            )
            .withColumn(_SLICE_COLUMN, explode("_borrowers"))
            .drop("_place", "_borrowers")
        )

    def _recent_totals(
        self,
        hot_df: DataFrame,
        lookback_s: int,
        measures: Sequence[str],
        by: Sequence[str],
    ) -> DataFrame:
        """Replicate per-second slice totals to other slices within the next `lookback_s` seconds."""
        time_col, *tiebreakers = self.order

        def make_search_key(key_hash: Column, timestamp: Column) -> Column:
            return struct(key_hash.alias("key"), timestamp.alias("time"))

        def get_boundary_key(boundary: Column) -> Column:
            return make_search_key(boundary["_key"], boundary[time_col])

        start = make_search_key(self._hash, col(time_col))
        end = make_search_key(self._hash, add_seconds(time_col, lookback_s))
        sums = (F.sum(measure).alias(measure) for measure in measures)
        totals_df = (
            hot_df.groupBy(*self._groups, time_col, *by)
            .agg(F.min(struct(*self.order)).alias("_first"), *sums)
            .select(
                *self._groups,
                time_col,
                *(f"_first.{c}" for c in tiebreakers),
                *by,
                *measures,
            )
        )
        totals_df = self._with_slices(totals_df, get_boundary_key, start, end)
        target_slices = array_remove("_slices", col(_SLICE_COLUMN))
        return totals_df.withColumn(_SLICE_COLUMN, explode(target_slices)).drop(
            "_slices"
        )
