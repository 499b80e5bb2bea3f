"""Detect benchmark contamination: retrieve with BM25, then verify question and answer overlap.

Terms are word bigrams, ignoring case and punctuation. Items are indexed in sections, and documents
are split into passages that overlap by one section length, so each copied section is fully
contained in some passage. Each passage is a query that retrieves all sections for which it reaches
a given fraction of the BM25 score of the section's own text. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    left,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_substr,
    size,
    substr,
    xxhash64,
)

from cardsentry.llm import arrays
from cardsentry.llm.arrays import Ragged
from cardsentry.llm.corpus import annotate, filter_by_keys, iter_text_chunks
from cardsentry.llm.wand import InvertedIndex
from cardsentry.operators.joins import lookup
from cardsentry.session import materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
SECTION_TERMS = 64
PASSAGE_STRIDE = 128
# A word counts as copied if it is part of an n-gram of this length that is also in the document.
RUN_WORDS = 4
FULL_SCORE = 1 << 20

_FINDINGS_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "bm25_share": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "copied_words": pa.int64(),
    }
)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The answer is the text after "Answer:" or, failing that, after the last question mark followed
    by more text. A text with neither is a completion item, whose answer is its second half.
    """
    text = coalesce("text", lit(""))
    question_candidates = [
        regexp_substr(text, lit(r"(?is)^.*?\banswer:")),
        regexp_substr(text, lit(r"(?s)^.*\?(?=\s++\S)")),
        regexp_substr(left(text, length(text) / 2), lit(r"(?s)^.*\s")),
    ]
    question = coalesce(*question_candidates, text)
    answer = substr(text, length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def hash_normalized_words(texts: pa.StringArray) -> Ragged:
    """Lowercase each text, tokenize it on whitespace and punctuation, and hash the words."""
    encoded = arrays.to_utf8_bytes(pc.utf8_lower(texts))
    data = encoded.values
    word_mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    # Match the UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data | 1 == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return arrays.hash_words(encoded, word_mask)


def _analyse_texts(texts: pa.StringArray) -> list:
    words = hash_normalized_words(texts)
    signed_hashes = Ragged(words.values.view(np.int64), words.offsets)
    return [signed_hashes.to_arrow(), arrays.hash_ngrams(words, 2).to_arrow()]


def _analyse_items(items: DataFrame) -> DataFrame:
    """Deduplicate items and add the hash key `item`, `words`, `terms` and `question_words`."""
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("question", "answer")]
    df = items.select(col("item_id").cast("bigint"), *text_cols).distinct()
    schema = "words array<bigint>, terms array<bigint>"
    df = annotate(
        df.withColumn("text", col("question")), _analyse_texts, schema
    ).select(
        "item_id",
        xxhash64("item_id", "question", "answer").alias("item"),
        size("words").alias("question_words"),
        concat_ws(" ", "question", "answer").alias("text"),
    )
    return (
        annotate(df, _analyse_texts, schema)
        .where(size("words") >= RUN_WORDS)
        .drop("text")
    )


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute a BM25 `score` per `item`, `section` and `term`, normalized to `FULL_SCORE`.

    `items` must have the columns `item` and `terms`.
    """
    terms = items.select("item", size("terms"), posexplode("terms"))
    terms = terms.toDF("item", "n_terms", "place", "term")
    section = expr(f"place * ceil(n_terms / {SECTION_TERMS}) DIV n_terms").alias(
        "section"
    )
    section_window = Window.partitionBy("item", "section")
    term_freqs = terms.groupBy("item", section, "term").agg(count("*").alias("tf"))
    term_freqs = materialize(
        term_freqs.withColumn("length", F.sum("tf").over(section_window))
    )
    num_sections, total_terms = term_freqs.agg(
        count_distinct("item", "section"), F.sum("tf")
    ).first()

    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    idf = log1p((num_sections - col("df") + 0.5) / (col("df") + 0.5))
    relative_length = col("length") * num_sections / lit(total_terms)
    weight = (
        idf * col("tf") * (K1 + 1) / (col("tf") + K1 * (1 - B + B * relative_length))
    )
    score = ceil(FULL_SCORE * weight / F.sum(weight).over(section_window)).alias(
        "score"
    )
    return lookup(term_freqs, doc_freqs, "term").select(
        "item", "section", "term", score
    )


@dataclass(frozen=True)
class Decontaminator:
    """Finds and removes documents that leak benchmark items.

    A retrieved item is a leak if at least `min_overlap` of the words in its question, its answer or
    both combined are copied. At least `min_words` words, or the whole item, must be copied. The
    index is split into shards of about `shard_words` words, and each shard scans the corpus once.
    """

    min_bm25_share: float = 0.2
    min_overlap: float = 0.5
    min_words: int = 10
    shard_words: int = 1_000_000

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document and leaked item (`item_id`, `question`, `answer`).

        The output has `doc_id`, `item_id`, the best passage's `bm25_share`, `question_overlap`,
        `answer_overlap` (0 for a part without words) and `copied_words`. Null text is treated as
        empty. Items with fewer than `RUN_WORDS` words never match, and duplicate items count
        once. Duplicate documents and null ids are reported as is.
        """
        items = materialize(_analyse_items(items))
        num_shards = math.ceil(
            (items.agg(F.sum(size("words"))).first()[0] or 0) / self.shard_words
        )
        docs = docs.select(col("doc_id").cast("bigint"), "text")
        empty_table = pa.schema(
            [("doc_id", pa.int64()), *_FINDINGS_SCHEMA]
        ).empty_table()
        leaks = [docs.sparkSession.createDataFrame(empty_table)]
        postings = materialize(build_bm25_postings(items))
        for shard_id in range(num_shards):
            in_shard = pmod("item", lit(num_shards)) == shard_id
            tables = (
                items.where(in_shard).drop("terms").toArrow(),
                postings.where(in_shard).toArrow(),
            )
            if tables[0].num_rows:
                broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
                leaks.append(
                    materialize(
                        docs.mapInArrow(self._scan(broadcast_tables), leaks[0].schema)
                    )
                )
                broadcast_tables.destroy()
        return reduce(DataFrame.union, leaks)

    def drop_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop the documents whose text leaks an item. Ids may be null or duplicated."""
        row_hash = xxhash64("doc_id", "text")
        leaks = self.find_leaks(docs.select(row_hash.alias("doc_id"), "text"), items)
        return filter_by_keys(docs, row_hash, leaks.select("doc_id"), keep=False)

    def _scan(self, broadcast_tables):
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = _IndexShard(self, *broadcast_tables.value)
            for batch in batches:
                row_indices, findings, row_offset = [], [], 0
                for texts in iter_text_chunks(batch["text"], max_bytes=4 << 20):
                    for row_idx, finding in shard.leaks(hash_normalized_words(texts)):
                        row_indices.append(row_offset + row_idx)
                        findings.append(finding)
                    row_offset += len(texts)
                result = pa.RecordBatch.from_struct_array(
                    pa.array(findings, pa.struct(_FINDINGS_SCHEMA))
                )
                yield result.add_column(
                    0, "doc_id", batch["doc_id"].take(np.array(row_indices, int))
                )

        return scan_partition


class _IndexShard:
    """A task-local shard of benchmark items and their inverted index."""

    def __init__(self, rules: Decontaminator, items: pa.Table, postings: pa.Table):
        self.rules = rules
        self.items = items.sort_by("item")
        item_keys, sections, terms, scores = (
            column.to_numpy() for column in postings.columns
        )
        item_indices = np.searchsorted(self.items["item"].to_numpy(), item_keys)
        section_keys, entry_ids = np.unique(
            item_indices << 32 | sections, return_inverse=True
        )
        self.item_of_entry = section_keys >> 32
        self.index = InvertedIndex.of(terms, entry_ids, scores)

    def leaks(self, words: Ragged) -> Iterator[tuple[int, tuple]]:
        """Yield each leak's row index in `words` and its `_FINDINGS_SCHEMA` values."""
        for row_idx, candidates in self._retrieve(arrays.hash_ngrams(words, 2)).items():
            doc_ngrams = np.sort(arrays.hash_sequences(words.row(row_idx), RUN_WORDS))
            for item_idx, score in candidates.items() if len(doc_ngrams) else ():
                if overlaps := self._verify(item_idx, doc_ngrams):
                    item_id = self.items["item_id"][item_idx].as_py()
                    yield row_idx, (item_id, min(score / FULL_SCORE, 1.0), *overlaps)

    def _retrieve(self, terms: Ragged) -> dict[int, dict[int, int]]:
        """Map each row to the candidate items retrieved by its passages and their best scores."""
        positions, term_ids = self.index.find_terms(terms.values)
        row_indices = np.searchsorted(terms.offsets, positions, "right") - 1
        passage_indices, passage_positions = np.divmod(
            positions - terms.offsets[row_indices], PASSAGE_STRIDE
        )
        query_offsets = arrays.lengths_to_offsets(terms.lengths // PASSAGE_STRIDE + 1)
        query_ids = query_offsets[row_indices] + passage_indices
        overlaps_previous = (passage_indices > 0) & (passage_positions < SECTION_TERMS)
        hits = self.index.search(
            np.append(query_ids, query_ids[overlaps_previous] - 1),
            np.append(term_ids, term_ids[overlaps_previous]),
            max(math.ceil(self.rules.min_bm25_share * FULL_SCORE), 1),
        )
        query_ids, entry_ids, scores = hits[np.argsort(hits[:, 2])].T
        row_indices = np.searchsorted(query_offsets, query_ids, "right") - 1
        best_scores = {}
        item_indices = self.item_of_entry[entry_ids]
        for row_idx, item_idx, score in zip(
            row_indices.tolist(), item_indices.tolist(), scores.tolist()
        ):
            best_scores.setdefault(row_idx, {})[item_idx] = score
        return best_scores

    def _verify(
        self, item_idx: int, doc_ngrams: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return the question overlap, answer overlap and copied word count, or None if no leak.

        `doc_ngrams` must be sorted.
        """
        words = self.items["words"][item_idx].values.to_numpy().view(np.uint64)
        item_ngrams = arrays.hash_sequences(words, RUN_WORDS)
        is_match = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, item_ngrams), mode="clip")
            == item_ngrams
        )
        is_copied = np.convolve(is_match, np.ones(RUN_WORDS, bool))
        if is_copied.sum() < min(self.rules.min_words, len(words)):
            return None
        parts = np.split(is_copied, [self.items["question_words"][item_idx].as_py()])
        overlaps = [part.sum() / max(len(part), 1) for part in parts]
        return (
            (*overlaps, is_copied.sum())
            if max(overlaps) >= self.rules.min_overlap
            else None
        )
