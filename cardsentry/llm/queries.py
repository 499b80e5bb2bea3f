"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from cardsentry.defaults import RUN_TIME
from cardsentry.llm.byte_pairs import get_vocabulary_path
from cardsentry.llm.corpus import read_table
from cardsentry.llm.decontamination import Decontaminator, split_items
from cardsentry.llm.jaccard_join import JaccardJoin
from cardsentry.llm.language_id import fit_language_model
from cardsentry.llm.license_scan import find_licenses
from cardsentry.llm.packing import GeneticPacker, tokenize_and_split
from cardsentry.llm.quality_model import fit_quality_model
from cardsentry.llm.quality_rules import LINE_RULES, LineCleaner
from cardsentry.llm.secret_scan import BASE_DETECTORS, find_secrets
from cardsentry.llm.token_counts import count_tokens
from cardsentry.llm.warc import WebArchive
from cardsentry.session import new_scratch_folder

MIN_QUALITY = 0.3
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold for the train/holdout split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs.where(~is_held_out), read_table(spark, sf_dir, "labels")
    )
    predicted_label = (col("score") >= MIN_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the pattern-only findings."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = fit_language_model(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a temporary web archive, then look up and read back each page's record."""
    pages = read_table(spark, sf_dir, "pages")
    archive = WebArchive(spark, new_scratch_folder(spark))
    archive.write(pages, RUN_TIME)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document leaks the item."""
    items = split_items(read_table(spark, sf_dir, "benchmark"))
    return Decontaminator().find_leaks(read_table(spark, sf_dir, "documents"), items)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (4-word shingles, Jaccard >= 0.85)."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, sf_dir, "documents")
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the limit, and how much text fits."""
    token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"), get_vocabulary_path(), TOKEN_LIMIT
    )
    return token_counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line-cleaning removal counts."""
    return (
        LineCleaner()
        .clean(read_table(spark, sf_dir, "documents"))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "lost_chars",
            *(f"n_{rule}_lines" for rule in LINE_RULES),
        )
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match, the matched passage, and all detected licences."""
    return find_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        get("findings", 0)["passage"].alias("passage"),
        concat_ws(",", sort_array("findings.license")).alias("licenses"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise and split `docs`, then assign each piece a training sequence and offset."""
    pieces = tokenize_and_split(
        docs, get_vocabulary_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return GeneticPacker(SEQUENCE_TOKENS).pack(pieces)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence packing plan for the whole corpus."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
