"""Build a packing plan for training sequences from raw documents.

Each stage takes a Spark session, the remaining documents, and the directory of auxiliary tables.
Its output is materialized as Parquet before the next stage reads it, so losing an executor only
recomputes part of one stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardsentry.llm.corpus import read_table
from cardsentry.llm.decontamination import Decontaminator, split_items
from cardsentry.llm.jaccard_join import JaccardJoin
from cardsentry.llm.quality_model import fit_quality_model
from cardsentry.llm.queries import MIN_QUALITY, pack_documents
from cardsentry.llm.secret_scan import redact_secrets
from cardsentry.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled `docs` and filter out low-quality documents.

    Null text is scored as an empty string. If no documents are labelled, all are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep(docs, MIN_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per connected component of near-duplicates (5-word Jaccard >= 0.8).

    Duplicate rows are kept once. Texts without words are not clustered and are all kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return Decontaminator().drop_leaks(
        docs, split_items(read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text yields only an EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
