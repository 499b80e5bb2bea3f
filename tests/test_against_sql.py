"""Check that every query with reference SQL matches it on sample, messy and empty data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    connect,
    settings,
    to_tuples,
)

PACKAGES = ["feeds", "history", "fraud", "plans", "analytics", "network", "streaming"]


def _collect_query_cases():
    for package in PACKAGES:
        queries = importlib.import_module(f"cardsentry.{package}.queries")
        statements = importlib.import_module(f"cardsentry.{package}.sql")
        for name, query in vars(queries).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == queries.__name__
            )
            if is_defined_in_module and hasattr(statements, name.upper()):
                yield pytest.param(query, getattr(statements, name.upper()), id=name)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, data):
    return request.getfixturevalue(f"{data}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, folder)
        return result_df.columns, to_tuples(result_df)

    module_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected = [params["query"] for params in module_params if params["data"] == data]
    with settings(
        spark, LARGE_DATA_SETTINGS if data == "messy" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in selected}


@pytest.mark.parametrize(("query", "statement"), list(_collect_query_cases()))
def test_query_matches_reference_sql(data, folder, outcomes, query, statement):
    columns, rows = outcomes[query].result()
    expected = connect(folder).sql(statement)
    assert columns == expected.columns
    assert_rows_equal(rows, expected)
    if data == "messy":
        assert rows, "the messy data must give every query something to find"
