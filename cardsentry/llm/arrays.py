"""NumPy helpers for ragged arrays and vectorized word hashing.

A ragged array is a flat array with `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [self.row(index) for index in range(len(self.offsets) - 1)]

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. On hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_utf8_bytes(texts: pa.StringArray) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def hash_words(text_bytes: Ragged, word_mask: np.ndarray) -> Ragged:
    """Compute a 64-bit hash for each word of each text. A word is a run of bytes in `word_mask`."""
    n_bytes = len(text_bytes.values)
    continues_word = np.zeros(n_bytes + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(n_bytes + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(blocks) + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))


def hash_sequences(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive word hashes."""
    n_windows = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:n_windows]
    for offset in range(1, ngram_size):
        hashes = hashes * _GOLDEN_GAMMA + word_hashes[offset : offset + n_windows]
    return mix64(hashes).view(np.int64)


def hash_ngrams(word_hashes: Ragged, ngram_size: int) -> Ragged:
    """Apply `hash_sequences` within each row. Rows shorter than `ngram_size` yield no hashes."""
    lengths = np.maximum(word_hashes.lengths - ngram_size + 1, 0)
    ngram_starts = concat_ranges(word_hashes.offsets[:-1], lengths)
    return Ragged(
        hash_sequences(word_hashes.values, ngram_size)[ngram_starts],
        lengths_to_offsets(lengths),
    )
