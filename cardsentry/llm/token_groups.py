"""In-memory groups of shingle sets, stored as a token union and a boolean membership matrix."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cardsentry.llm import arrays

GROUP_SCHEMA = (
    "names array<string>, copies array<bigint>, sizes array<bigint>, tokens array<bigint>,"
    " holdings binary"
)
GROUP_COLUMNS = ("names", "copies", "sizes", "tokens", "holdings")
_TOKENS_PER_CHUNK = 8192


@dataclass(frozen=True)
class TokenGroup:
    """A group of shingle sets.

    Member i has ID `names[i]`, contains `sizes[i]` tokens and represents `copies[i]` documents.
    `tokens` is the members' sorted union, and `holdings[i, j]` is true if member i has token j.
    """

    names: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holdings: np.ndarray

    @classmethod
    def of(cls, members: Sequence[tuple[str, int, np.ndarray]]) -> "TokenGroup":
        """Build a group from (name, document count, sorted tokens) tuples."""
        names, doc_counts, token_sets = zip(*members)
        tokens = arrays.distinct(np.concatenate(token_sets))
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        for row, member_tokens in zip(membership, token_sets):
            row[np.searchsorted(tokens, member_tokens)] = True
        return cls(
            np.array(names),
            np.array(doc_counts),
            membership.sum(axis=1),
            tokens,
            membership,
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "TokenGroup":
        names, doc_counts, sizes, tokens = (
            row[name].values.to_numpy(zero_copy_only=False)
            for name in GROUP_COLUMNS[:-1]
        )
        packed = np.frombuffer(row["holdings"].as_buffer(), np.uint8)
        membership = np.unpackbits(packed, count=len(sizes) * len(tokens)).view(bool)
        return cls(names, doc_counts, sizes, tokens, membership.reshape(len(sizes), -1))

    def to_row(self) -> dict:
        packed = np.packbits(self.holdings).tobytes()
        return {**vars(self), "names": self.names.tolist(), "holdings": packed}

    def probes(
        self, shared_tokens: np.ndarray, group_counts: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the prefix-filter tokens used to find candidate sets in other groups.

        `shared_tokens` are the tokens that also occur in other groups, and `group_counts` is the
        number of groups containing each. A member's prefix is its rarest tokens, just enough that a
        set missing all of them cannot reach `threshold`, so the prefixes of similar sets always
        overlap. Returns (token, min size, max size) rows, where the sizes are those of the members
        whose prefix contains the token.
        """
        frequencies = np.ones(len(self.tokens), np.int64)
        frequencies[np.searchsorted(self.tokens, shared_tokens)] = group_counts
        order = np.argsort(frequencies, kind="stable")
        min_sizes = np.full_like(frequencies, self.sizes.max())
        max_sizes = np.zeros_like(frequencies)
        for row, size, min_overlap in zip(
            self.holdings, self.sizes, self._needed(threshold)
        ):
            prefix = order[row[order]][: size - min_overlap + 1]
            min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
            max_sizes[prefix] = np.maximum(max_sizes[prefix], size)
        return np.column_stack([self.tokens, min_sizes, max_sizes])[
            (max_sizes > 0) & (frequencies > 1)
        ]

    def links(self, other: "TokenGroup", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the (self, other) member pairs meeting the Jaccard threshold.

        A set's overlap with a group's token union is an upper bound on its overlap with any member.
        Sets whose bound is too low are pruned before the pairwise comparison.
        """
        positions = np.searchsorted(other.tokens, self.tokens)
        is_shared = other.tokens.take(positions, mode="clip") == self.tokens
        self_shared = self.holdings[:, is_shared]
        other_shared = other.holdings[:, positions[is_shared]]
        rows = np.flatnonzero(self_shared.sum(axis=1) >= self._needed(threshold))
        columns = np.flatnonzero(other_shared.sum(axis=1) >= other._needed(threshold))

        overlaps = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(
            0, self_shared.shape[1] if overlaps.size else 0, _TOKENS_PER_CHUNK
        ):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            left = self_shared[rows, chunk]
            right = other_shared[columns, chunk]
            overlaps += (left.astype(np.float32) @ right.astype(np.float32).T).astype(
                np.int64
            )
        union_sizes = self.sizes[rows, None] + other.sizes[columns] - overlaps
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        adjacency = np.zeros((len(self.sizes), len(other.sizes)), bool)
        adjacency[np.ix_(rows, columns)] = is_similar
        return adjacency

    def _needed(self, threshold: Fraction) -> np.ndarray:
        """Return the minimum overlap each member needs with another set to reach `threshold`."""
        return -(-self.sizes * threshold.numerator // threshold.denominator)


def summarize_links(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> Iterator[tuple]:
    """Aggregate similarity edges between two groups, or within one, to a row per linked member.

    Each row contains the member's name, the name of the root of its connected component over
    these edges, and the number of documents it is linked to.
    """
    adjacency = left.links(right, threshold)
    rows, columns = np.nonzero(adjacency)
    if left is right:
        np.fill_diagonal(adjacency, False)
        names = left.names
        link_counts = adjacency @ left.copies
    else:
        columns = columns + len(left.sizes)
        names = np.concatenate([left.names, right.names])
        link_counts = np.concatenate(
            [adjacency @ right.copies, left.copies @ adjacency]
        )

    parents = np.arange(len(names))
    while not np.array_equal(src_roots := parents[rows], dst_roots := parents[columns]):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    members = np.flatnonzero(link_counts)
    return zip(names[members], names[parents[members]], link_counts[members].tolist())
