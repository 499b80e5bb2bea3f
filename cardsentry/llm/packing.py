"""Pack tokenised documents into fixed-length sequences, minimising their number by genetic search.

The search uses Falkenauer's grouping genetic algorithm ("A hybrid grouping genetic algorithm for
bin packing", 1996), in which each gene is a whole bin. Pieces are distributed round-robin into
shards of bounded size with similar length distributions. Each shard is optimised by several
islands, each a separate group in a Spark job. Between epochs, a shuffle migrates each island's
best packing to the next island.

Random number generators are seeded by shard, island and epoch, so task retries are deterministic.
"""

import math
import zlib
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from cardsentry.llm import arrays
from cardsentry.llm.byte_pairs import BytePairs
from cardsentry.llm.corpus import annotate
from cardsentry.session import materialize, get_shuffle_partitions

_PIECE_FIELDS = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
_POPULATION_SCHEMA = (
    "shard bigint, island int, lengths array<int>, bins array<int>, cost array<bigint>"
)


def tokenize_and_split(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split the result if it exceeds `capacity`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids_crc32` (over little-endian 32-bit ids),
    plus `ids` if `keep_ids` is set. Only a document's first piece can be shorter than `capacity`.
    Null or empty text yields just `end_id`. Duplicate rows and null ids are processed normally.
    """
    encoder = BytePairs.load(vocabulary_path)

    def split_tokens(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, end_id).astype("<u4")
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        pieces = []
        for start, end in zip([0, *ends], ends):
            piece = len(pieces), start, end - start, zlib.crc32(ids[start:end])
            pieces.append(
                (*piece, ids[start:end].astype(np.int32)) if keep_ids else piece
            )
        return pieces

    def tokenize_batch(texts: pa.StringArray) -> list:
        return [[split_tokens(ids) for ids in encoder.encode(texts).rows()]]

    schema = f"pieces array<struct<{_PIECE_FIELDS}{', ids: array<int>' if keep_ids else ''}>>"
    encoded = annotate(
        docs.select("doc_id", "text"), tokenize_batch, schema, max_bytes=4 << 20
    )
    return encoded.select("doc_id", inline("pieces"))


class Packing(NamedTuple):
    """A bin-packing solution: each item's bin index and each bin's load. No bin is empty."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key favouring fewer bins, then uneven loads, which are closer to freeing a bin."""
        return len(self.loads), -int(self.loads @ self.loads)


@dataclass(frozen=True)
class Island:
    """Genetic operators for packing items of the given `lengths`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        loads = np.bincount(bins, self.lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def best_fit(self, bins: np.ndarray, noise: float = 0.0) -> Packing:
        """Place each unassigned item (bin -1) in the fullest bin that fits it, or in a new bin.

        Items are placed longest first. `noise` is the relative standard deviation of the jitter
        applied to their lengths when sorting.
        """
        unassigned = np.flatnonzero(bins < 0)
        noisy_lengths = self.lengths[unassigned] * (
            1 + noise * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        loads = np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

        # Bit r of `space_mask` is set while some bin has exactly r tokens of free space.
        bins_by_space = defaultdict(list)
        space_mask = 0
        n_bins = len(loads)
        assignments = []
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        for bin_id, free_space in zip(
            open_bins.tolist(), (self.capacity - loads[open_bins]).tolist()
        ):
            bins_by_space[free_space].append(bin_id)
            space_mask |= 1 << free_space
        for length in self.lengths[unassigned].tolist():
            if fit_mask := space_mask >> length:
                free_space = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_space[free_space].pop()
                if not bins_by_space[free_space]:
                    space_mask ^= 1 << free_space
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            bins_by_space[free_space - length].append(bin_id)
            space_mask |= 1 << free_space - length
            assignments.append(bin_id)
        bins = bins.copy()
        bins[unassigned] = assignments
        return self.packing(bins)

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Create a child by injecting well-filled bins from `donor` into `recipient`.

        Recipient bins containing an injected item are removed, and their remaining items are
        reinserted using best fit.
        """
        well_filled_bins = np.flatnonzero(donor.loads >= donor.loads.mean())
        is_injected = np.zeros(len(donor.loads), bool)
        is_injected[
            self.random.choice(well_filled_bins, self.random.integers(1, 17))
        ] = True
        is_duplicate = is_injected[donor.bins]
        is_removed = np.zeros(len(recipient.loads), bool)
        is_removed[recipient.bins[is_duplicate]] = True
        bins = np.where(is_removed[recipient.bins], -1, recipient.bins)
        bins[is_duplicate] = len(recipient.loads) + donor.bins[is_duplicate]
        return self.best_fit(bins)

    def mutate(self, packing: Packing) -> Packing:
        """Remove random bins, weighted by free space, and reinsert their items using best fit."""
        weights = self.capacity - packing.loads + 0.5
        is_removed = np.zeros(len(weights), bool)
        n_samples = self.random.integers(2, 33)
        is_removed[
            self.random.choice(len(weights), n_samples, p=weights / weights.sum())
        ] = True
        return self.best_fit(
            np.where(is_removed[packing.bins], -1, packing.bins), noise=0.2
        )

    def found(self, population_size: int) -> list[Packing]:
        """Create the initial population from best-fit decreasing and randomised variants of it."""
        unassigned_bins = np.full(len(self.lengths), -1)
        return [
            self.best_fit(unassigned_bins, noise)
            for noise in np.linspace(0, 0.1, population_size)
        ]

    def evolve(
        self, population: list[Packing], population_size: int, max_children: int
    ) -> list[Packing]:
        """Run up to `max_children` rounds of crossover and mutation.

        The best `population_size` packings survive each round and are returned best first.
        """
        min_bins = math.ceil(self.lengths.sum() / self.capacity)
        by_cost = {packing.cost: packing for packing in population}
        for _ in range(max_children):
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:population_size]
            }
            parents = list(by_cost.values())
            if len(parents[0].loads) == min_bins:
                break
            recipient_index, donor_index = np.sort(
                self.random.integers(len(parents), size=2)
            )
            child = self.crossover(parents[recipient_index], parents[donor_index])
            for packing in (child, self.mutate(child)):
                by_cost[packing.cost] = packing
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]


@dataclass(frozen=True)
class GeneticPacker:
    """Sequence packer with a configurable genetic search budget.

    Each task holds `population` packings of about `shard_pieces` pieces.
    """

    capacity: int
    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children_per_epoch: int = 30
    seed: int = 0

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece a `sequence_id` and an `offset`, leaving no gaps between pieces.

        Every row, including duplicates, is placed exactly once. No shard uses more sequences than
        best-fit decreasing would. Raises `ValueError` unless every `length` is 1 to `capacity`.
        """
        pieces = materialize(pieces.drop("sequence_id", "offset"))
        is_valid_length = col("length").between(1, self.capacity).eqNullSafe(True)
        is_partial = col("length") < self.capacity
        n_invalid, n_partial = pieces.agg(
            count_if(~is_valid_length), count_if(is_partial)
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} pieces are not 1 to {self.capacity} tokens long"
            )

        # Start with one sequence per piece. The ids are ordered by length, so round-robin
        # assignment gives every shard a similar length distribution.
        columns = [f"`{column}`" for column in pieces.columns]
        sort_keys = ["length", xxhash64(to_json(struct(*columns)))]
        sorted_pieces = pieces.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        indexed_pieces = materialize(
            sorted_pieces.withColumn("sequence_id", monotonically_increasing_id())
        )
        shard_id = col("sequence_id") % max(math.ceil(n_partial / self.shard_pieces), 1)
        item = struct(col("length").cast("int").alias("length"), "sequence_id")
        shards = indexed_pieces.where(is_partial).groupBy(shard_id.alias("shard"))
        shards = shards.agg(sort_array(collect_list(item)).alias("items"))

        assignments = shards.join(self._search(shards), "shard").select(
            "items.sequence_id", "items.length", "bins"
        )
        assignments = assignments.mapInPandas(
            _assign_sequence_offsets, "member bigint, leader bigint, place bigint"
        )
        return indexed_pieces.join(
            assignments, indexed_pieces.sequence_id == assignments.member, "left"
        ).select(
            *(indexed_pieces[column] for column in columns),
            coalesce(assignments.leader, indexed_pieces.sequence_id).alias(
                "sequence_id"
            ),
            coalesce(assignments.place, lit(0)).alias("offset"),
        )

    def _search(self, shards: DataFrame) -> DataFrame:
        """Return the `bins` of the best packing for each `shard` across all its islands."""
        individuals = shards.select(
            "shard",
            explode(lit(list(range(self.islands)))).alias("island"),
            col("items.length").alias("lengths"),
        )
        # Rows are small but CPU-intensive, so set the partition count regardless of data size.
        n_partitions = get_shuffle_partitions(shards.sparkSession)
        for epoch in range(self.epochs):
            islands = individuals.repartition(n_partitions, "shard", "island").groupBy(
                "shard", "island"
            )
            individuals = islands.applyInPandas(self.epoch(epoch), _POPULATION_SCHEMA)
        best_packings = individuals.groupBy("shard").agg(
            F.min(struct("cost", "bins")).alias("best")
        )
        return best_packings.select("shard", "best.bins")

    def epoch(self, epoch_index: int):
        """Build the `applyInPandas` function for one epoch.

        The function evolves one island and migrates its best packing to the next island.
        """

        def evolve_island(group: pd.DataFrame) -> pd.DataFrame:
            shard_id, island_id, lengths = group[["shard", "island", "lengths"]].iloc[0]
            rng = np.random.default_rng([self.seed, shard_id, island_id, epoch_index])
            island = Island(lengths, self.capacity, rng)
            if epoch_index == 0:
                population = island.found(self.population)
            else:
                population = [
                    island.packing(bins) for bins in sorted(group.bins, key=bytes)
                ]
            population = island.evolve(
                population, self.population, self.children_per_epoch
            )
            routed_packings = [((island_id + 1) % self.islands, population[0])]
            if epoch_index + 1 < self.epochs:
                routed_packings += [(island_id, packing) for packing in population]
            return pd.DataFrame(
                [
                    (shard_id, target_island, lengths, p.bins, p.cost)
                    for target_island, p in routed_packings
                ]
            )

        return evolve_island


def _assign_sequence_offsets(batches):
    """Assign contiguous offsets in each bin, using its longest piece's id as the sequence id."""
    for batch in batches:
        for piece_ids, lengths, bins in batch.itertuples(index=False):
            order = np.argsort(bins, kind="stable")[::-1]
            piece_ids = piece_ids[order]
            starts = arrays.lengths_to_offsets(lengths[order])[:-1]
            is_bin_start = arrays.is_run_start(bins[order])
            first_in_bin = np.flatnonzero(is_bin_start)[np.cumsum(is_bin_start) - 1]
            offsets = starts - starts[first_in_bin]
            yield pd.DataFrame(
                {
                    "member": piece_ids,
                    "leader": piece_ids[first_in_bin],
                    "place": offsets,
                }
            )
