"""Check that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cardsentry.analytics import queries, volumes
from cardsentry.fraud.sql import TERMINAL_CITIES
from tests.support.compare import assert_rows_equal, connect, to_tuples


@pytest.mark.parametrize("data", ["messy_dir", "medium_dir", "empty_dir"])
def test_active_card_count_is_exact_at_low_cardinality(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = connect(folder).sql(f"""
        SELECT ['city_day', 'city', 'day', 'total'][grouping(city, transaction_day) + 1] AS level,
            city AS terminal_city, transaction_day, count(DISTINCT card_num) AS active_cards
        FROM (SELECT *, transaction_date::DATE AS transaction_day FROM fact_transactions)
        JOIN {TERMINAL_CITIES} USING (terminal) WHERE city IS NOT NULL
        GROUP BY CUBE (city, transaction_day) HAVING active_cards > 0""")
    assert_rows_equal(queries.approx_active_cards(spark, folder), exact)


def test_high_cardinality_estimate_is_within_tolerance_and_order_independent(spark):
    transactions_df = spark.range(200_000).selectExpr(
        "string(id) AS transaction_id",
        "string(id) AS card_num",
        "'t' AS terminal",
        "TIMESTAMP_NTZ '2024-02-10' AS transaction_date",
    )
    cities_df = spark.sql("SELECT 't' AS terminal, 'Alpha' AS terminal_city")
    estimates = to_tuples(volumes.active_cards(transactions_df, cities_df))
    assert [row[-1] for row in estimates] == pytest.approx([200_000] * 4, rel=0.04)
    duplicated_df = transactions_df.union(transactions_df).repartition(5)
    assert_rows_equal(volumes.active_cards(duplicated_df, cities_df), estimates)


@pytest.mark.parametrize("data", ["messy_dir", "large_dir", "empty_dir"])
def test_quantiles_are_observed_amounts_within_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = connect(folder).sql(
        """
        SELECT (oper_type, oper_result), list(amount ORDER BY amount)
        FROM (SELECT DISTINCT * FROM fact_transactions) WHERE amount IS NOT NULL GROUP BY 1"""
    )
    amounts = dict(exact.fetchall())
    estimates = defaultdict(list)
    rows = to_tuples(queries.approx_amount_quantiles(spark, folder).orderBy("permille"))
    for oper_type, oper_result, permille, size, amount in rows:
        group = amounts[oper_type, oper_result]
        min_rank = bisect_left(group, amount) + 1
        max_rank = bisect_right(group, amount)
        tolerance = size / 2000 + 1
        assert size == len(group)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= size * permille / 1000 <= max_rank + tolerance
        estimates[oper_type, oper_result].append(amount)
    assert estimates.keys() == amounts.keys()
    assert all(
        len(quantiles) == 4 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )
