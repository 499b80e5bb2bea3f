"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Covers null, empty and whitespace-only text, duplicate rows, null and duplicate IDs, and long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Twice the very same row."),
    (5, "Twice the very same row."),
    (None, "A row without an id."),
    (6, "An id with two texts."),
    (6, "Ünï 😀 \x00 \u00a0 \u2028 中文"),
    (7, "!?" * 50),
    (8, " ".join(f"word{n * n % 9973}" for n in range(40_000))),
    (9, "x" * 70_000),
]


def make_corpus(spark, rows, num_partitions=3):
    """Create a (`doc_id`, `text`) DataFrame from tuples, or from texts with IDs starting at 0."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs, *column_names):
    """Add columns whose names collide with an operator's own, plus one that requires quoting."""
    return docs.withColumns(dict.fromkeys([*column_names, "odd.name"], lit("mine")))


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = ["ba", "ko", "li", "mun", "ter", "so", "ple", "ri", "an", "du"]
    word_ids = (str(int(vocabulary ** rng.random())) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def generate_prose(rng: Random, num_sentences: int) -> str:
    """Generate synthetic sentences with occasional line breaks."""
    sentences = (
        " ".join(words(rng, rng.randint(6, 16))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def read_table_rows(data_dir, table_name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def runs_python_or_shuffles(df) -> bool:
    """Return whether the DataFrame's physical plan includes Python execution or a shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))
