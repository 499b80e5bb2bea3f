"""Helpers for comparing Spark results and exercising large-data code paths on small inputs."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cardsentry.operators.copies import MIN_SLICE_SETTING
from tests.support.builders import INPUT_TABLES

# Force large-data code paths on small inputs: split keys into slices and use shuffle joins.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect(folder):
    """Return an in-memory DuckDB connection loaded with the input tables from `folder`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create(table.name)
    return connection


def to_tuples(rows):
    """Convert a Spark DataFrame, DuckDB relation or list of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))
    return (
        rows.fetchall()
        if isinstance(rows, duckdb.DuckDBPyRelation)
        else list(map(tuple, rows))
    )


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in to_tuples(rows)
    )


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Column names must also match when both inputs have them.
    """
    if hasattr(actual, "columns") and hasattr(expected, "columns"):
        assert actual.columns == expected.columns
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert {
        "surplus": actual_rows - expected_rows,
        "missing": expected_rows - actual_rows,
    } == {"surplus": {}, "missing": {}}
