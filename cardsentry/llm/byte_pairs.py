"""Vectorized byte-level BPE using dynamic programming over prefixes.

The encoding of a prefix is the encoding of a shorter prefix plus one token, so only the last token
of each prefix is needed: counts are computed incrementally, and ids are recovered by backtracking.

To find the last token, start with the last byte. The preceding text ends in a known token, built
from that text's last byte by a chain of merges. If a token in that chain merges with the current
token at a lower rank than the chain's next merge, the two are merged and the search continues left.

Texts are first pre-tokenized into pieces that no token spans, and each unique piece is encoded
once. The results match those of the `tokenizers` library without added special tokens.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import pre_tokenizers

from cardsentry.llm import arrays
from cardsentry.llm.arrays import Ragged

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Suffixes that byte-level pre-tokenizers split off, with their apostrophe, as a separate piece.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Encoding is vectorized up to this many bytes per piece. The few longer pieces finish in a loop.
_MAX_VECTORIZED_BYTES = 48


def get_vocabulary_path(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> str:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _SplitOffsets(NamedTuple):
    """Byte offsets of all piece boundaries and of spans that split differently when truncated."""

    bounds: np.ndarray
    special_starts: np.ndarray
    special_ends: np.ndarray
    parted_spaces: np.ndarray
    long_contractions: np.ndarray


@dataclass(frozen=True)
class BytePairs:
    """A BPE vocabulary with tokens indexed by rank: the 256 bytes, then one token per merge."""

    pairs: pd.Index
    right_parts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a `tokenizers` JSON file. Raise `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        # The format maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            b for b in range(256) if b == ord(" ") or not chr(b).isprintable()
        ]
        ranks = {
            chr(256 + remapped_bytes.index(b) if b in remapped_bytes else b): b
            for b in range(256)
        }
        merge_pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError("each merge must make a new token from two older ones")
            merge_pairs.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        left_ranks, right_ranks = np.array(merge_pairs, np.int64).reshape(-1, 2).T
        return cls(
            pd.Index(left_ranks * len(ranks) + right_ranks),
            np.concatenate([np.full(256, -1), right_ranks]).astype(np.int32),
            np.array([len(token) for token in ranks], np.int32),
            np.array([config["model"]["vocab"][token] for token in ranks], np.uint32),
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = arrays.to_utf8_bytes(texts)
        splits = self._cut(text_bytes)
        pieces, inverse = _deduplicate_rows(Ragged(text_bytes.values, splits.bounds))
        last_tokens, counts = self._solve(pieces)

        n_tokens = counts[pieces.offsets[1:] - 1]
        offsets = arrays.lengths_to_offsets(n_tokens)
        ids = np.empty(offsets[-1], np.uint32)
        positions = pieces.offsets[1:] - 1
        output_idx = offsets[1:] - 1
        while len(positions):
            ids[output_idx] = self.ids[last_tokens[positions]]
            has_more = counts[positions] > 1
            positions = (positions - self.lengths[last_tokens[positions]])[has_more]
            output_idx = output_idx[has_more] - 1

        special_ids = [
            self.special_ids[text_bytes.values[start:end].tobytes()]
            for start, end in zip(splits.special_starts, splits.special_ends)
        ]
        special_idx = np.arange(len(special_ids))
        inverse[np.searchsorted(splits.bounds, splits.special_starts)] = (
            len(n_tokens) + special_idx
        )
        ids = np.append(ids, np.array(special_ids, np.uint32))
        encoded = Ragged(ids, np.append(offsets, offsets[-1] + 1 + special_idx)).take(
            inverse
        )
        return Ragged(
            encoded.values,
            encoded.offsets[np.searchsorted(splits.bounds, text_bytes.offsets)],
        )

    def prefix_counts(self, texts: pa.StringArray) -> Ragged:
        """Count the tokens in each text's first 0, 1, 2, ... code points, encoded independently."""
        text_bytes = arrays.to_utf8_bytes(texts)
        is_continuation = text_bytes.values & 0xC0 == 0x80
        counts = self._byte_prefix_counts(text_bytes)[~np.roll(is_continuation, -1)]
        offsets = arrays.lengths_to_offsets(
            text_bytes.lengths
            - arrays.count_by_row(is_continuation, text_bytes.offsets)
        )
        return Ragged(
            np.insert(counts, offsets[:-1], 0), offsets + np.arange(len(offsets))
        )

    def _byte_prefix_counts(self, text_bytes: Ragged) -> np.ndarray:
        """Return the token count of the prefix ending at each byte."""
        splits = self._cut(text_bytes)
        pieces, inverse = _deduplicate_rows(Ragged(text_bytes.values, splits.bounds))
        counts = Ragged(self._solve(pieces)[1], pieces.offsets).take(inverse).values
        counts[splits.special_ends - 1] = 1
        counts[splits.long_contractions + 1] = 2

        token_offsets = arrays.lengths_to_offsets(counts[splits.bounds[1:] - 1])
        first_pieces = np.searchsorted(splits.bounds, text_bytes.offsets)
        tokens_before = token_offsets[:-1] - np.repeat(
            token_offsets[first_pieces[:-1]], np.diff(first_pieces)
        )
        counts += np.repeat(tokens_before.astype(np.int32), np.diff(splits.bounds))

        # The last character of a whitespace run is split off, unless the prefix ends there.
        piece_idx = np.searchsorted(splits.bounds, splits.parted_spaces) - 1
        ends = splits.parted_spaces + _utf8_char_lengths(
            text_bytes.values[splits.parted_spaces]
        )
        runs, inverse = _deduplicate_rows(
            _slices(text_bytes.values, splits.bounds[piece_idx], ends)
        )
        counts[ends - 1] = (
            tokens_before[piece_idx]
            + self._solve(runs)[1][runs.offsets[1:] - 1][inverse]
        )

        # A truncated special token is ordinary text and may merge with the preceding piece.
        if len(splits.special_starts):
            piece_idx = np.searchsorted(splits.bounds, splits.special_starts)
            piece_idx -= ~np.isin(
                splits.special_starts,
                np.append(text_bytes.offsets, splits.special_ends),
            )
            tails = _slices(
                text_bytes.values, splits.bounds[piece_idx], splits.special_ends - 1
            )
            tail_counts = self._byte_prefix_counts(tails) + np.repeat(
                tokens_before[piece_idx], tails.lengths
            )
            partial_lengths = splits.special_ends - 1 - splits.special_starts
            tail_positions = arrays.concat_ranges(
                tails.offsets[1:] - partial_lengths, partial_lengths
            )
            counts[arrays.concat_ranges(splits.special_starts, partial_lengths)] = (
                tail_counts[tail_positions]
            )
        return counts

    def _cut(self, text_bytes: Ragged) -> _SplitOffsets:
        """Pre-tokenize into special tokens, contractions, and runs of one character class.

        A run may include one leading space.
        """
        data = text_bytes.values
        raw_bytes = text_bytes.values.tobytes()
        starts, ends = self._special_spans(raw_bytes, text_bytes.offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([text_bytes.offsets, starts, ends])] = True
        classes = _classify_characters(data)

        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        is_space = classes == _SPACE
        repeated_spaces = 1 + np.flatnonzero(
            is_space[1:] & is_space[:-1] & ~is_hard_boundary[1:-1]
        )
        repeated_spaces = repeated_spaces[data[repeated_spaces] & 0xC0 != 0x80]
        next_starts = repeated_spaces + _utf8_char_lengths(data[repeated_spaces])
        space_splits = repeated_spaces[
            ~is_hard_boundary[next_starts] & ~is_space.take(next_starts, mode="clip")
        ]
        is_split[space_splits] = True
        special_interiors = arrays.concat_ranges(starts + 1, ends - starts - 1)
        is_split[special_interiors], is_hard_boundary[special_interiors] = False, True

        long_contractions = []
        for match in re.finditer(f"'(?:{'|'.join(CONTRACTIONS)})".encode(), raw_bytes):
            start, end = match.span()
            if (
                is_split[start]
                and not is_hard_boundary[start + 1]
                and not is_hard_boundary[end - 1]
            ):
                is_split[start + 1], is_split[end] = False, True
                long_contractions += [start] * (end - start == 3)
        return _SplitOffsets(
            np.flatnonzero(is_split),
            starts,
            ends,
            space_splits,
            np.array(long_contractions, int),
        )

    def _special_spans(self, raw_bytes: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if special_tokens := sorted(
            (s for s in self.special_ids if s in raw_bytes), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
            for start, end in zip(offsets[:-1], offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(raw_bytes, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _solve(self, pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last token and the token count for every byte prefix of each piece."""
        last_tokens = pieces.values.astype(np.int64)
        counts = np.ones(len(last_tokens), np.int32)
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        for offset in range(1, min(_MAX_VECTORIZED_BYTES, lengths.max(initial=0))):
            starts = starts[lengths > offset]
            lengths = lengths[lengths > offset]
            active = positions = starts + offset
            while len(active):
                tokens = last_tokens[active]
                merged = self._join_all(
                    last_tokens[active - self.lengths[tokens]], tokens
                )
                merged_idx = np.flatnonzero(merged)
                active = active[merged_idx]
                merged = merged[merged_idx]
                last_tokens[active] = merged
                active = active[self.lengths[merged] <= offset]
            positions = positions[self.lengths[last_tokens[positions]] <= offset]
            counts[positions] += counts[
                positions - self.lengths[last_tokens[positions]]
            ]

        merge_cache = {}
        is_long = lengths > _MAX_VECTORIZED_BYTES
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            self._finish(
                memoryview(last_tokens[start:end]),
                memoryview(counts[start:end]),
                merge_cache,
            )
        return last_tokens, counts

    def _join_all(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Merge each right token with its left token or a suffix of it; 0 if no merge applies."""
        result = np.zeros(len(right_tokens), np.int64)
        rows = np.arange(len(right_tokens))
        parent_ranks = _NO_MERGE_RANK
        while len(rows):
            merged = (
                self.pairs.get_indexer(left_tokens * len(self.ids) + right_tokens) + 256
            )
            eligible_idx = np.flatnonzero((merged > 255) & (merged < parent_ranks))
            result[rows[eligible_idx]] = merged[eligible_idx]
            multibyte_idx = np.flatnonzero(left_tokens > 255)
            rows = rows[multibyte_idx]
            right_tokens = right_tokens[multibyte_idx]
            parent_ranks = left_tokens[multibyte_idx]
            left_tokens = self.right_parts[parent_ranks].astype(np.int64)
        return result

    def _join(self, left_token: int, right_token: int) -> int:
        """Merge a single token pair; the scalar version of `_join_all`."""
        result, parent_rank = 0, _NO_MERGE_RANK
        while left_token >= 0:
            pair_key = left_token * len(self.ids) + right_token
            if (
                pair_key in self.pairs
                and (merged := self.pairs.get_loc(pair_key) + 256) < parent_rank
            ):
                result = merged
            left_token, parent_rank = int(self.right_parts[left_token]), left_token
        return result

    def _finish(
        self, last_tokens: memoryview, counts: memoryview, merge_cache: dict
    ) -> None:
        """Complete `_solve` in place for one long piece, memoizing merges in `merge_cache`."""
        lengths = memoryview(self.lengths)
        for position in range(_MAX_VECTORIZED_BYTES, len(last_tokens)):
            while (prev_position := position - lengths[last_tokens[position]]) >= 0:
                pair = last_tokens[prev_position], last_tokens[position]
                if (merged := merge_cache.get(pair)) is None:
                    merged = merge_cache[pair] = self._join(*pair)
                if not merged:
                    counts[position] += counts[prev_position]
                    break
                last_tokens[position] = merged


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in config["added_tokens"]:
        unsupported_settings += map(token.get, ("single_word", "lstrip", "rstrip"))
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_settings):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    return Ragged(
        data[arrays.concat_ranges(starts, ends - starts)],
        arrays.lengths_to_offsets(ends - starts),
    )


def _deduplicate_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the unique byte rows and the inverse indices that reconstruct the input."""
    buffers = map(pa.py_buffer, (rows.offsets.astype(np.int32), rows.values))
    encoded = pa.StringArray.from_buffers(
        len(rows.offsets) - 1, *buffers
    ).dictionary_encode()
    return arrays.to_utf8_bytes(encoded.dictionary), encoded.indices.to_numpy().astype(
        np.int64
    )


def _utf8_char_lengths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0xC0, 0xE0, 0xF0], lead_bytes, "right")


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return each byte's character class, probing `tokenizers` to match its Unicode tables."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    ascii_classes = bytes(classify(chr(byte)) for byte in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    starts = np.flatnonzero(data >= 0xC0)
    lengths = _utf8_char_lengths(data[starts])
    unique_chars, inverse = _deduplicate_rows(_slices(data, starts, starts + lengths))
    multibyte_classes = np.array(
        [classify(row.tobytes().decode()) for row in unique_chars.rows()], np.uint8
    )
    classes[arrays.concat_ranges(starts, lengths)] = np.repeat(
        multibyte_classes[inverse], lengths
    )
    return classes
