"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized across queries.

Each query has one cursor per term, which traverses that term's posting list in entry ID order. All
queries advance in lockstep, so each iteration takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from cardsentry.llm import arrays

POSTINGS_PER_BLOCK = 8
_FILTER_SIZE = 1 << 22


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and entry. Scores are integers, so all bounds are exact.

    A posting's key is `term_id * span + entry_id`. Each posting also stores its block's maximum
    score and last entry ID.
    """

    terms: np.ndarray
    term_filter: np.ndarray
    term_starts: np.ndarray
    term_max: np.ndarray
    span: int
    keys: np.ndarray
    entries: np.ndarray
    scores: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    @classmethod
    def of(
        cls, term_hashes: np.ndarray, entry_ids: np.ndarray, scores: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from one or more postings: term hash, small integer entry ID and score."""
        order = np.lexsort((entry_ids, term_hashes))
        term_hashes = term_hashes[order]
        entry_ids = entry_ids[order]
        scores = scores[order]
        is_term_start = arrays.is_run_start(term_hashes)
        term_starts = np.flatnonzero(is_term_start)
        term_ids = np.cumsum(is_term_start) - 1
        is_block_start = (
            np.arange(len(term_hashes)) - term_starts[term_ids]
        ) % POSTINGS_PER_BLOCK == 0
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        term_filter = np.zeros(_FILTER_SIZE, bool)
        term_filter[term_hashes & _FILTER_SIZE - 1] = True
        span = int(entry_ids.max()) + 1
        return cls(
            term_hashes[term_starts],
            term_filter,
            np.append(term_starts, len(term_hashes)),
            np.maximum.reduceat(scores, term_starts),
            span,
            term_ids * span + entry_ids,
            entry_ids,
            scores,
            np.maximum.reduceat(scores, block_starts)[block_ids],
            np.maximum.reduceat(entry_ids, block_starts)[block_ids],
        )

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed terms in `hashes`, along with their term IDs."""
        positions = np.flatnonzero(self.term_filter[hashes & _FILTER_SIZE - 1])
        term_ids = np.searchsorted(self.terms, hashes[positions])
        found = self.terms.take(term_ids, mode="clip") == hashes[positions]
        return positions[found], term_ids[found]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows for all entries scoring at least `threshold`.

        `threshold` must be positive. `query_ids` and `term_ids` are parallel arrays, and repeated
        pairs are deduplicated.
        """
        query, term = np.divmod(
            arrays.distinct(query_ids * len(self.terms) + term_ids), len(self.terms)
        )
        cursor = self.term_starts[term]
        results = [np.empty((0, 3), np.int64)]
        while len(cursor):
            order = np.argsort(query * self.span + self.entries[cursor], kind="stable")
            query = query[order]
            term = term[order]
            cursor = cursor[order]
            entry = self.entries[cursor]
            is_query_start = arrays.is_run_start(query)
            query_starts = np.flatnonzero(is_query_start)
            query_indices = np.cumsum(is_query_start) - 1

            # The pivot is the first entry where the cumulative term maxima reach the threshold.
            cumulative_bounds = arrays.lengths_to_offsets(self.term_max[term])
            meets_threshold = (
                cumulative_bounds[1:] - cumulative_bounds[query_starts][query_indices]
                >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry, self.span), query_starts
            )
            pivot = pivots[query_indices]

            # The pivot's score is exact once the query's first cursor is aligned with it.
            score = np.add.reduceat(
                np.where(entry == pivot, self.scores[cursor], 0), query_starts
            )
            is_aligned = entry[query_starts] == pivots
            is_hit = is_aligned & (score >= threshold)
            results.append(
                np.column_stack(
                    [query[query_starts[is_hit]], pivots[is_hit], score[is_hit]]
                )
            )

            to_advance = np.flatnonzero((entry <= pivot) & (pivot < self.span))
            next_entries = np.minimum.reduceat(
                np.where(entry > pivot, entry, self.span), query_starts
            )
            bounds, block_ends = self._block_bounds(
                query_indices[to_advance], term[to_advance], pivots
            )
            # If the block-max bound is below the threshold, nothing can match before the earliest
            # block end or the next cursor's entry, so skip to whichever comes first.
            target = np.where(
                bounds < threshold,
                np.minimum(block_ends, next_entries),
                pivots + is_aligned,
            )
            cursor[to_advance] = self._seek(
                term[to_advance], target[query_indices[to_advance]]
            )

            is_active = (pivot < self.span) & (cursor < self.term_starts[term + 1])
            query = query[is_active]
            term = term[is_active]
            cursor = cursor[is_active]
        return np.concatenate(results)

    def _seek(self, term_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Find each term's first posting at or after its entry ID, or its posting list's end."""
        return np.searchsorted(self.keys, term_ids * self.span + entry_ids)

    def _block_bounds(
        self, query_indices: np.ndarray, term_ids: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's summed block maxima at its pivot and earliest exclusive block end."""
        positions = self._seek(term_ids, pivots[query_indices])
        has_posting = positions < self.term_starts[term_ids + 1]
        query_indices = query_indices[has_posting]
        positions = positions[has_posting]
        bounds = np.zeros_like(pivots)
        block_ends = np.full_like(pivots, self.span)
        np.add.at(bounds, query_indices, self.block_max[positions])
        np.minimum.at(block_ends, query_indices, self.block_last[positions] + 1)
        return bounds, block_ends
