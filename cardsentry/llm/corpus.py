"""Corpus table schemas and shared helpers for adding columns and filtering rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsentry.operators.joins import lookup
from cardsentry.session import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Tasks process text in chunks to bound memory usage. An oversized text gets its own chunk.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
# A hash table of this many 64-bit keys takes about 100 MB.
MAX_BROADCAST_KEYS = 3_000_000

# Takes non-null texts and returns one array per output column.
Measure = Callable[[pa.StringArray], Sequence]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS` from `<folder>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + max_rows)
        yield texts[start:stop].fill_null("").cast(pa.string())
        start = stop


def make_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return prefix + "_" * max(map(len, df.columns))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand the struct `fields` into columns, replacing existing columns with the same names.

    The struct is unpacked by a generator, so the optimizer evaluates it once per row and does not
    inline it into downstream filters.
    """
    unpacked = inline(array(fields))
    return df.select(*_other_columns(df, df.select(unpacked).columns), unpacked)


def _other_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    excluded = {name.lower() for name in names}
    return [
        "`{}`".format(c.replace("`", "``"))
        for c in df.columns
        if c.lower() not in excluded
    ]


def measure_text(
    measure: Measure,
    schema: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply `measure` to the `text` column in chunks and return a struct matching `schema`."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch, max_bytes, max_rows):
                columns = [
                    pa.array(c, f.type)
                    for c, f in zip(measure(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return measure_texts("text")


def annotate(
    docs: DataFrame, measure: Measure, schema: str, **chunk_limits: int
) -> DataFrame:
    """Add the fields computed by `measure_text` as columns."""
    return with_struct_fields(docs, measure_text(measure, schema, **chunk_limits))


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose integer `key` is in `keys`, or drop them if `keep` is false.

    `keys` is a single-column DataFrame and is counted first. Up to `MAX_BROADCAST_KEYS` it is
    broadcast to avoid shuffling text; above that, both sides are shuffled. Null keys never match.
    """
    join_key = make_unique_column_name(df, "key")
    keys = materialize(keys.toDF(join_key))
    join_type = "left_semi" if keep else "left_anti"
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), key == col(join_key), join_type)
    return lookup(
        df.withColumn(join_key, key), keys.distinct(), join_key, join_type
    ).drop(join_key)
