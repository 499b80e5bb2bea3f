"""Test that packings are valid and complete, and that genetic search beats best-fit decreasing."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cardsentry.llm import queries
from cardsentry.llm.byte_pairs import get_vocabulary_path
from cardsentry.llm.packing import GeneticPacker, Island, tokenize_and_split
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def count_valid_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def reference_pieces(doc_id, token_ids, capacity):
    ends = sorted(range(len(token_ids), 0, -capacity))
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        checksum = zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end]))
        yield doc_id, piece, start, end - start, checksum


def generate_triplet_lengths(n_bins):
    """Generate `n_bins` triplets of lengths, each summing to 1000, that defeat greedy packing."""
    rng = np.random.default_rng(4)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 300, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_query_matches_reference_tokenizer_and_packs_tightly(
    spark, medium_dir, library_ids
):
    rows = queries.packed_sequences(spark, medium_dir).collect()
    expected = [
        piece
        for doc in read_table_rows(medium_dir, "documents")
        for piece in reference_pieces(
            doc["doc_id"], [*library_ids(doc["text"]), 2], 1024
        )
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    assert (
        count_valid_sequences(rows, 1024)
        <= 1.005 * sum(row.length for row in rows) / 1024
    )


def test_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(40)
    (greedy,) = Island(lengths, 1000, np.random.default_rng(0)).found(1)
    pieces = spark.createDataFrame(
        pd.DataFrame({"number": range(120), "length": lengths})
    )
    packed = GeneticPacker(1000).pack(pieces)
    rows = packed.collect()
    assert 40 <= count_valid_sequences(rows, 1000) < len(greedy.loads)
    assert_rows_equal(packed.select("*"), rows)


def test_crossover_preserves_whole_donor_bins():
    island = Island(generate_triplet_lengths(30), 1000, np.random.default_rng(1))
    (recipient,), donor = island.found(1), island.packing(np.arange(90) % 30)
    for _ in range(20):
        child = island.crossover(recipient, donor)
        assert child.loads.max() <= 1000 and child.loads.sum() == 30_000
        assert any(
            len(set(child.bins[donor.bins == bin_id])) == 1 for bin_id in range(30)
        )


def test_elite_migrates_to_next_island():
    lengths = generate_triplet_lengths(30)
    optimal = np.arange(90) % 30
    population = [(0, 2, lengths, np.arange(90)), (0, 2, lengths, optimal)]
    rows = pd.DataFrame(population, columns=["shard", "island", "lengths", "bins"])
    evolved = GeneticPacker(1000, islands=3).epoch(1)(rows).itertuples(index=False)
    assert [bins.tolist() for _, island, _, bins, _ in evolved if island == 0] == [
        optimal.tolist()
    ]


def test_edge_case_rows_across_multiple_shards(spark, library_ids):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + [(10, "The same.")] * 60),
        "length",
        "pieces",
    )
    pieces = tokenize_and_split(
        docs, get_vocabulary_path(), 64, end_id=2, keep_ids=True
    )
    packer = GeneticPacker(64, shard_pieces=16)
    rows = packer.pack(with_conflicting_columns(pieces, "offset", "member")).collect()
    count_valid_sequences(rows, 64)
    texts = docs.select("doc_id", "text").collect()
    expected = [
        p for n, text in texts for p in reference_pieces(n, [*library_ids(text), 2], 64)
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    reassembled = [
        token for row in sorted(r for r in rows if r.doc_id == 8) for token in row.ids
    ]
    assert reassembled == [*library_ids(dict(EDGE_CASE_ROWS)[8]), 2]


def test_empty_input_and_invalid_piece_lengths(spark):
    assert queries.pack_documents(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        GeneticPacker(8).pack(
            spark.createDataFrame([(0,), (8,), (9,), (None,)], "length bigint")
        )
