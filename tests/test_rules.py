"""Boundary tests for each fraud rule, checked against hand-written expected alerts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cardsentry import schemas
from cardsentry.fraud.owners import Versions
from cardsentry.fraud.rules import (
    DOCUMENT_RULES,
    SEQUENCE_RULES,
    BlacklistedPassport,
    Rule,
)
from cardsentry.fraud.screening import RuleEngine
from cardsentry.functions.versions import OPEN_END
from cardsentry.sources.tables import TableFolder
from tests.support.builders import START, holders, make_transaction, write_tables
from tests.support.compare import assert_rows_equal, to_tuples

SOUTH = {"at": "south"}


def tries(*offsets, amounts=(40, 30, 20)):
    return [
        (offset, {"amount": amount, "result": "REJECT"})
        for offset, amount in zip(offsets, amounts)
    ]


# Each scenario uses one card: transactions as (offset, overrides), expected alerts as (event_type, offset).
# Offsets are in seconds from START.
SCENARIOS = {
    "travel just inside the limit": ([(0, {}), (8599, SOUTH)], [("3", 0)]),
    "travel at the limit": ([(0, {}), (8600, SOUTH)], []),
    "travel within one second": ([(5, {}), (5, SOUTH)], [("3", 5)]),
    "same city": ([(0, {}), (60, {})], []),
    "payment second": ([(0, {}), (60, SOUTH | {"kind": "PAYMENT"})], []),
    "payment first": ([(0, {"kind": "PAYMENT"}), (60, SOUTH)], [("3", 0)]),
    "padded payment": ([(0, {}), (60, SOUTH | {"kind": "PAYMENT "})], [("3", 0)]),
    "no type": ([(0, {}), (60, SOUTH | {"kind": None})], []),
    "unknown terminal between": ([(0, {}), (30, {"at": "?"}), (60, SOUTH)], []),
    "there and back": ([(0, {}), (30, SOUTH), (60, {})], [("3", 0), ("3", 30)]),
    "probing at the limit": (
        [*tries(0, 9, 1200), (900_000, {"amount": 10})],
        [("4", 900_000)],
    ),
    "probing too slow": ([*tries(0, 9, 1201), (1202, {"amount": 10})], []),
    "equal tries": ([*tries(0, 1, 2, amounts=(40, 30, 30)), (3, {"amount": 10})], []),
    "null try": ([*tries(0, 1, 2, amounts=(40, None, 20)), (3, {"amount": 10})], []),
    "equal withdrawal": ([*tries(0, 1, 2), (3, {"amount": 20})], []),
    "two tries": ([*tries(0, 1), (2, {"amount": 20}), (3, {"amount": 10})], []),
    "payment last": ([*tries(0, 1, 2), (3, {"amount": 10, "kind": "PAYMENT"})], []),
    "four tries": (
        [*tries(0, 1, 2, 3, amounts=(9, 8, 7, 6)), (4, {"amount": -1})],
        [("4", 4)],
    ),
}


@pytest.fixture(scope="module")
def story_alerts(spark, tmp_path_factory):
    rows = [
        make_transaction(f"{card} {n}", offset, card=card, **overrides)
        for card, (transactions, _) in SCENARIOS.items()
        for n, (offset, overrides) in enumerate(transactions)
    ]
    tables = holders(SCENARIOS) | {schemas.TRANSACTIONS: rows * 2}
    folder = TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("stories"), tables)
    )
    return RuleEngine(folder, SEQUENCE_RULES).alerts().collect()


@pytest.mark.parametrize("card", SCENARIOS)
def test_sequence_rules(story_alerts, card):
    card_alerts = [
        alert for alert in story_alerts if alert.passport == f"passport {card}"
    ]
    actual = sorted(
        (alert.event_type, (alert.event_dt - START).total_seconds())
        for alert in card_alerts
    )
    assert actual == SCENARIOS[card][1]


def test_document_expiry_at_midnight_boundary(spark, tmp_path):
    tables = holders(["card"], passport_end=START.date(), account_end=START.date())
    tables[schemas.TRANSACTIONS] = [
        make_transaction(str(offset), offset) for offset in (-1, 0, 1)
    ]
    alerts_df = RuleEngine(
        TableFolder(spark, write_tables(tmp_path, tables)), DOCUMENT_RULES
    ).alerts()
    assert_rows_equal(
        alerts_df.select("event_type", "transaction_id"),
        [("0", "1"), ("2", "0"), ("2", "1")],
    )


def test_passport_blacklisted_twice_after_transaction_alerts_once(spark, tmp_path):
    tables = holders(["card"]) | {
        schemas.TRANSACTIONS: [make_transaction("1", 0)] * 2,
        schemas.BLACKLIST: [(date(2030, 1, day), "passport card") for day in (1, 2)],
    }
    alerts_df = RuleEngine(TableFolder(spark, write_tables(tmp_path, tables))).alerts()
    assert to_tuples(alerts_df) == [
        ("1", START, "passport card", "Doe Sam ", "phone", "1", START.date())
    ]


@pytest.mark.parametrize(
    ("versions", "expected"),
    [
        (
            Versions.ANY,
            [("early", "old"), ("early", "new"), ("late", "old"), ("late", "new")],
        ),
        (Versions.CURRENT, [("early", "new"), ("late", "new")]),
        (Versions.AS_OF, [("early", "old"), ("late", "new")]),
    ],
)
def test_version_policy_resolves_owner_of_reassigned_card(
    spark, tmp_path, versions, expected
):
    tables = holders(["old", "new"]) | {
        schemas.CARDS_HIST: [
            (
                "card",
                "account old",
                datetime(2020, 1, 1),
                START - timedelta(seconds=1),
                "N",
            ),
            ("card", "account new", START, OPEN_END, "N"),
        ],
        schemas.TRANSACTIONS: [
            make_transaction("early", -1),
            make_transaction("late", 0),
        ],
        schemas.BLACKLIST: [
            (date(2020, 1, 1), f"passport {name}") for name in ("old", "new")
        ],
    }
    folder = TableFolder(spark, write_tables(tmp_path, tables))
    alerts_df = RuleEngine(folder, [BlacklistedPassport()], versions).alerts()
    assert_rows_equal(
        alerts_df.selectExpr("transaction_id", "split(passport, ' ')[1]"), expected
    )


def test_rule_engine_supports_custom_rules(spark, tmp_path):
    class RepeatedAmount(Rule):
        event_type = "9"
        reads = ("amount",)
        lookback = 1

        def fires(self):
            return col("amount") == col("prev1.amount")

    rows = [
        make_transaction("1", 0, 5),
        make_transaction("2", 1, 7),
        make_transaction("3", 2, 7),
    ]
    folder = write_tables(
        tmp_path, holders(["card"]) | {schemas.TRANSACTIONS: rows * 2}
    )
    alerts_df = RuleEngine(TableFolder(spark, folder), [RepeatedAmount()]).alerts(
        keep=["terminal"]
    )
    assert_rows_equal(
        alerts_df.select("transaction_id", "event_type", "terminal"),
        [("3", "9", "north")],
    )
