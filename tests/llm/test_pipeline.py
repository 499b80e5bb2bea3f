"""Test that every pipeline stage is applied and that clean documents are retained."""

import shutil
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardsentry.llm.corpus import read_table
from cardsentry.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def test_pipeline_filters_and_redacts_injected_documents(
    spark, medium_dir, tmp_path, library_ids
):
    docs = read_table_rows(medium_dir, "documents")
    benchmark_text = read_table_rows(medium_dir, "benchmark")[0]["text"]
    rng = Random(2)
    clean, contaminated, sensitive = (generate_prose(rng, 40) for _ in range(3))
    # The password is a fake test value.
    injected = {
        5000: clean,
        5001: "!! ".join(generate_prose(rng, 40).upper().split()),
        5002: clean + " A small addition.",
        5003: f"{contaminated} {benchmark_text}",
        5004: f"{sensitive} password=not-a-real-one here.",
    }
    docs += [
        {"doc_id": n, "text": text, "n_chars": len(text)}
        for n, text in injected.items()
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(f"{medium_dir}/{name}", tmp_path / name)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(packed.groupBy("doc_id").sum("length").collect())
    assert {n: count for n, count in token_counts.items() if n in injected} == {
        5000: len(library_ids(clean)) + 1,
        5004: len(library_ids(f"{sensitive} [REDACTED] here.")) + 1,
    }
    assert len(token_counts) > 0.7 * len(docs)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "empty table"])
def test_filter_stages_preserve_schema(spark, sample_dir, rows):
    empty = read_table(spark, sample_dir, "documents").limit(0)
    docs = empty.unionByName(make_corpus(spark, rows), allowMissingColumns=True)
    docs = with_conflicting_columns(
        docs.withColumn("doc_id", -docs.doc_id), "score", "key", "secrets", "piece"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = materialize(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        docs = result
    assert docs.count() == len(set(rows))
    assert pack(spark, docs, sample_dir).where("piece = 0").count() == len(set(rows))
