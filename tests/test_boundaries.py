"""Boundary tests for reports, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from cardsentry import schemas
from cardsentry.analytics import queries as analytics
from cardsentry.feeds import queries as feeds
from cardsentry.fraud import queries as fraud
from cardsentry.functions.versions import OPEN_END
from cardsentry.history import queries as history
from tests.support.builders import (
    ALWAYS_VALID,
    HEADER,
    START,
    holders,
    make_transaction,
    write_tables,
)
from tests.support.compare import assert_rows_equal

DAY_S, WEEK_S = 86400, 604800
TODAY, LONG_AGO = START.date(), date(2020, 1, 1)
NAME = ("Doe", "Sam", None, None)


def at(offset_s):
    return START + timedelta(seconds=offset_s)


def with_fraud_label(row, is_fraud):
    return (*row[:-1], is_fraud)


def listed(*cards, day=LONG_AGO):
    return {schemas.BLACKLIST: [(day, f"passport {card}") for card in cards]}


def tries(card, *offsets_s):
    return [
        make_transaction(f"{card}{n}", s, 90 - n, card, result="REJECT")
        for n, s in enumerate(offsets_s)
    ]


def make_travel_transactions(card, gap_s, to="south"):
    return [
        make_transaction(f"{card} left", 0, card=card),
        make_transaction(card, gap_s, card=card, at=to),
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, transactions=(), *tables):
        rows = {schemas.TRANSACTIONS: list(transactions)}
        for table, table_rows in (
            item for rows_by_table in tables for item in rows_by_table.items()
        ):
            rows[table] = rows.get(table, []) + table_rows
        return query(spark, write_tables(tmp_path, rows))

    return run_query


def test_subtotals_count_distinct_transactions_and_passports(run):
    rows = [make_transaction("1", DAY_S - 1), make_transaction("2", DAY_S)]
    tables = holders(["card"], account_end=TODAY + timedelta(days=1)), listed("card")
    summary_df = run(analytics.alerts_daily_summary, rows, *tables).where(
        "level <> 'day_rule'"
    )
    expected = [
        ("day", TODAY, None, 1, 1, 1),
        ("day", date(2024, 2, 11), None, 2, 1, 1),
        ("rule", None, "1", 2, 2, 1),
        ("rule", None, "2", 1, 1, 1),
        ("total", None, None, 3, 2, 1),
    ]
    assert_rows_equal(summary_df, expected)


def test_priority_ranks_by_rule_count_then_alert_count_with_ties(run):
    rows = make_travel_transactions("a", 5) + [
        make_transaction(str(n), n, card=c) for n, c in enumerate("bbbbbcccccd")
    ]
    profile_df = run(
        analytics.client_alert_profile, rows, holders("abcd"), listed(*"abcd")
    )
    expected = [
        (f"passport {card}", priority) for card, priority in zip("abcd", [1, 2, 2, 4])
    ]
    assert_rows_equal(profile_df.select("passport", "priority"), expected)


def test_alert_cases_split_only_on_gaps_over_one_day(run):
    rows = [make_transaction("1", 0), make_transaction("2", DAY_S, result="REJECT")]
    rows.append(make_transaction("3", 2 * DAY_S + 1))
    cases_df = run(analytics.alert_cases, rows, holders(["card"]), listed("card")).drop(
        "passport"
    )
    third_ts = at(2 * DAY_S + 1)
    assert_rows_equal(
        cases_df,
        [(at(0), at(DAY_S), 2, 2, "1", 100), (third_ts, third_ts, 1, 1, "1", 100)],
    )


def test_precision_ignores_unreviewed_alerts_and_recall_counts_unflagged_fraud(run):
    labels = [True, False, False, False, None]
    rows = [
        with_fraud_label(make_transaction(str(n), n), label)
        for n, label in enumerate(labels)
    ]
    rows += [with_fraud_label(make_transaction("missed", 0, card="other"), True)] * 2
    metrics_df = run(analytics.rule_precision, rows, holders(["card"]), listed("card"))
    no_alert_rows = [(code, 0, 0, 0, None, 0.0) for code in "0234"]
    assert_rows_equal(
        metrics_df,
        [*no_alert_rows, *((code, 5, 4, 1, 0.25, 0.5) for code in ("1", "any"))],
    )


def test_travel_threshold_is_exclusive_and_probing_threshold_is_inclusive(run):
    rows = (
        make_travel_transactions("a", 3600)
        + tries("b", 0, 1, 2400)
        + [make_transaction("cash", 9999, 1, "b")]
    )
    triggered_df = run(analytics.rule_threshold_sweep, rows, holders([])).where(
        "transactions > 0"
    )
    thresholds = [("3", 8600), ("3", 14400), ("4", 2400), ("4", 3600)]
    assert_rows_equal(triggered_df, [(*threshold, 1, 1) for threshold in thresholds])


def test_median_travel_gap_is_interpolated_for_even_count(run):
    rows = [
        row
        for card, gap in zip("abcde", [1, 10, 15, 8599, 8600])
        for row in make_travel_transactions(card, gap)
    ]
    pairs_df = run(analytics.travel_city_pairs, rows, holders([]))
    assert_rows_equal(pairs_df, [("Northtown", "Southtown", 4, 4, 1, 12.5)])


def test_travel_conflicts_skip_transactions_without_a_city(run):
    terminal_by_offset = {0: "north", 1: "north", 9: "north", 20: None, 8600: "south"}
    rows = [
        make_transaction(str(offset_s), offset_s, at=terminal)
        for offset_s, terminal in terminal_by_offset.items()
    ]
    conflicts_df = run(analytics.travel_window_conflicts, rows, holders([]))
    assert_rows_equal(conflicts_df, [("8600", "card", at(8600), "Southtown", 2, 8591)])


def test_equal_amount_starts_new_probing_run_and_is_not_a_cash_out(run):
    amounts = [9, 8, 7, 7, 6, 5, 4]
    rows = [
        make_transaction(str(n), n, amount, result="REJECT")
        for n, amount in enumerate(amounts)
    ]
    rows += [
        make_transaction("equal", 9, 4),
        *tries("b", 0, 1, WEEK_S),
        make_transaction("c", WEEK_S, 87, "b"),
    ]
    runs_df = run(analytics.probing_runs, rows).drop("card_num", "started_at")
    expected = [
        ("0", 3, 2, 9, 7, None),
        ("3", 4, 3, 7, 4, None),
        ("b0", 3, WEEK_S, 90, 88, 87),
    ]
    assert_rows_equal(runs_df, expected)


def test_ranking_keeps_top_ten_per_city_and_breaks_ties_by_lower_volume(run):
    terminal_ids = list("abcdefghijk")
    terminals = {
        schemas.TERMINALS_HIST: [
            (terminal, "ATM", "Southtown", None, *ALWAYS_VALID)
            for terminal in terminal_ids
        ]
    }
    rows = [
        row
        for terminal in terminal_ids
        for row in make_travel_transactions(terminal, 5, to=terminal)
    ] + [make_transaction("x", 0, at="a")]
    ranking_df = run(
        analytics.terminal_risk_ranking, rows, holders(terminal_ids), terminals
    )
    assert_rows_equal(
        ranking_df.select("city_rank", "terminal_id"),
        list(enumerate(terminal_ids[1:], 1)),
    )


def test_skimming_window_is_strictly_before_fraud_and_at_most_one_week(run):
    lead_times = {"a": 1, "b": WEEK_S, "c": WEEK_S + 1, "d": 0}
    rows = [
        make_transaction(f"use {card}", -lead_s, card=card)
        for card, lead_s in lead_times.items()
    ]
    rows += [
        with_fraud_label(make_transaction(card, 0, card=card, at="south"), True)
        for card in lead_times
    ]
    assert_rows_equal(
        run(analytics.compromised_terminals, rows), [("north", 2, 4, 0.5)]
    )


def test_exposure_splits_at_start_of_first_blacklist_date(run):
    rows = [
        make_transaction("1", -1, 7),
        make_transaction("2", 0, -2),
        make_transaction("3", 1, None),
    ]
    rows += tries("card", 2)
    tables = (
        holders(["card"]),
        listed("card", day=TODAY),
        listed("card", day=date(2024, 3, 1)),
    )
    exposure_df = run(analytics.blacklist_exposure, rows + rows, *tables)
    assert_rows_equal(exposure_df, [("passport card", TODAY, 1, 7, 2, -2)])


def test_former_passport_version_end_is_inclusive(run):
    closed_versions = [
        (
            f"client {card}",
            *NAME,
            f"passport old {card}",
            None,
            None,
            ALWAYS_VALID[0],
            at(end),
            "N",
        )
        for card, end in {"a": 0, "b": -1, "c": 0}.items()
    ]
    tables = holders("abc"), listed("old a", "old b", "old c", "c", day=TODAY)
    result_df = run(
        analytics.blacklist_former_passports,
        [],
        {schemas.CLIENTS_HIST: closed_versions},
        *tables,
    )
    expected = [("client a", True), ("client b", False)]
    assert_rows_equal(result_df.select("client_id", "listed_while_held"), expected)


def test_thirty_day_expiry_window_includes_both_bounds(run):
    in_window = holders("a", passport_end=date(2024, 3, 3)), holders(
        "b", account_end=date(2024, 4, 1)
    )
    out_of_window = holders(
        "c", passport_end=date(2024, 3, 2), account_end=date(2024, 4, 2)
    )
    rows = [make_transaction("1", 5, card="a")] * 2 + [
        make_transaction("2", 9, card="c")
    ]
    expected = [
        ("passport", "client a", date(2024, 3, 3), 1, at(5)),
        ("account", "account b", date(2024, 4, 1), 0, None),
    ]
    assert_rows_equal(
        run(analytics.expiring_documents, rows, *in_window, out_of_window), expected
    )


def test_heavy_hitter_threshold_is_one_in_five_hundred_rejects(run):
    cards = ["heavy"] * 4 + ["light"] + [None] * 1995
    rows = [
        make_transaction(str(n), n, card=c, result="REJECT", at=None)
        for n, c in enumerate(cards)
    ]
    assert_rows_equal(
        run(analytics.approx_heavy_hitters, rows + rows[4:5] * 9),
        [("card", "heavy", 4)],
    )


def test_duplicate_input_rows_multiply_alert_copies(run):
    duplicate_cards = {schemas.CARDS_HIST: holders(["card"])[schemas.CARDS_HIST]}
    tables = holders(["card"]), duplicate_cards, listed(*["card"] * 5)
    alerts_df = run(
        fraud.fraud_alerts_with_repeats, [make_transaction("1", 0)] * 3, *tables
    )
    assert_rows_equal(alerts_df.select("event_type", "copies"), [("1", 3 * 2 * 5)])


def test_enrichment_uses_latest_current_version_and_keeps_unmatched_rows(run):
    reassigned_card = {schemas.CARDS_HIST: [("a", "account b", START, OPEN_END, "N")]}
    rows = [make_transaction("1", 0, card="a")] * 2 + [
        make_transaction("2", 0, card="x", at="nowhere")
    ]
    enriched_df = run(
        fraud.enriched_transactions, rows, holders("ab"), reassigned_card, listed("b")
    )
    result_df = enriched_df.select(
        "transaction_id", "client_id", "fio", "terminal_city", "blacklisted"
    )
    expected = [
        ("1", "client b", "Doe Sam ", "Northtown", True),
        ("2", None, None, None, False),
    ]
    assert_rows_equal(result_df, expected)


def test_unresolved_transaction_reports_first_failed_lookup(run):
    incomplete_dimensions = {
        schemas.CARDS_HIST: [
            ("lost", "nowhere", *ALWAYS_VALID),
            ("orphan", "unowned", *ALWAYS_VALID),
        ],
        schemas.ACCOUNTS_HIST: [("unowned", None, "nobody", *ALWAYS_VALID)],
        schemas.TERMINALS_HIST: [("south", "ATM", None, None, START, OPEN_END, "N")],
    }
    cases = [
        (None, None, "no_card", "no_terminal"),
        (" card", "east", "unknown_card", "unknown_terminal"),
        ("lost", "south", "unknown_account", "no_city"),
        ("orphan", "north", "no_open_client", None),
    ]
    rows = [
        make_transaction(str(n), 0, card=case[0], at=case[1])
        for n, case in enumerate(cases)
    ]
    rows.append(make_transaction("sound", 0))
    result_df = run(
        fraud.unresolved_transactions, rows, holders(["card"]), incomplete_dimensions
    )
    assert_rows_equal(result_df.drop("transaction_id"), cases)


def test_detects_renewal_for_client_with_null_passport_number(run):
    client_fields = ("client card", *NAME, None)
    tables = holders(["card"]) | {
        schemas.CLIENTS_HIST: [(*client_fields, LONG_AGO, None, *ALWAYS_VALID)],
        schemas.SRC_CLIENTS: [(*client_fields, TODAY, None, START, None)],
    }
    stale_df = run(
        fraud.stale_expiry_alerts,
        [make_transaction("false", 0), make_transaction("true", 1)],
        tables,
    )
    assert_rows_equal(
        stale_df.select("transaction_id", "passport", "event_type"),
        [("false", None, "0")],
    )


def test_corrected_line_conflicts_but_exact_duplicate_does_not(run):
    lines = [
        f"1;{START};{amount};card;WITHDRAW;SUCCESS;north"
        for amount in ("100", "100,01")
    ]
    file = ("a/transactions_01032024.txt", START, "\n".join([HEADER, *lines]).encode())
    landing = {schemas.LANDING_FILES: [file]}
    conflicts_df = run(
        feeds.conflicting_transaction_lines, [make_transaction("1", 0)], landing
    )
    assert_rows_equal(conflicts_df, [(file[0], 3, "1", "amount", "100.00", "100.01")])


def test_broken_dimension_links_report_parent_status(run):
    accounts = [
        ("closed", None, None, ALWAYS_VALID[0], START, "N"),
        ("deleted", None, None, START, OPEN_END, "Y"),
        ("empty", None, None, *ALWAYS_VALID),
    ]
    cards = [
        ("card", account, *ALWAYS_VALID)
        for account in ("closed", "deleted", "empty", "unknown")
    ]
    tables = holders("a"), {schemas.ACCOUNTS_HIST: accounts, schemas.CARDS_HIST: cards}
    links_df = run(history.broken_dimension_links, [], *tables).select(
        "parent_key", "status"
    )
    non_null_key_rows = [
        (status, status) for status in ("closed", "deleted", "unknown")
    ]
    assert_rows_equal(links_df, [*non_null_key_rows, (None, "empty")])


def test_turnover_counts_reappearing_terminal_as_added(run):
    snapshots = [{"a": "x", "b": "x"}, {"a": "y"}, {"a": "y", "b": "x"}]
    rows = [
        (terminal, "ATM", city, None, at(day * DAY_S), None)
        for day, cities in enumerate(snapshots)
        for terminal, city in cities.items()
    ]
    turnover_df = run(history.terminal_list_turnover, [], {schemas.SRC_TERMINALS: rows})
    assert_rows_equal(
        turnover_df.drop("create_dt"), [(2, 2, 0, 0), (1, 0, 1, 1), (2, 1, 0, 0)]
    )


def make_report_row(offset_s, card, event_type, phone="phone"):
    timestamp = at(offset_s)
    return (
        timestamp,
        card and f"passport {card}",
        "Doe Sam ",
        phone,
        event_type,
        timestamp.date(),
    )


def test_reconciliation_matches_rows_one_to_one_and_splits_at_watermark(run):
    rows = [
        make_transaction(str(s), s) for s in (0, 1, DAY_S, 2 * DAY_S - 1, 2 * DAY_S)
    ]
    report_rows = [make_report_row(0, "card", "1")] * 2 + [
        make_report_row(1, "card", "1", None),
        make_report_row(DAY_S, "card", "1"),
    ]
    state = {
        schemas.PUBLISHED_REPORT: report_rows,
        schemas.LOAD_MARKS: [("MART", "REP_FRAUD", rows[3][1])],
    }
    result_df = run(
        fraud.report_reconciliation, rows, holders(["card"]), listed("card"), state
    )
    expected = [
        (3, 2, 1, 2, 1, 0, True),
        (1, 2, 1, 0, 1, 0, True),
        (0, 1, 0, 0, 0, 1, False),
    ]
    assert_rows_equal(result_df.drop("report_dt", "event_type"), expected)


def test_evidence_spans_long_gaps_and_keeps_unmatched_report_rows(run):
    rows = [
        make_transaction("a", 0),
        make_transaction("b", WEEK_S),
        make_transaction("c", WEEK_S),
    ] * 2
    report_rows = [
        make_report_row(0, "card", "3"),
        make_report_row(WEEK_S, "card", "4"),
        make_report_row(0, None, "0"),
    ] * 2
    result_df = run(
        fraud.report_evidence,
        rows,
        holders(["card"]),
        {schemas.PUBLISHED_REPORT: report_rows},
    )
    expected = [
        *(("3", "a", step, txn_id) for step, txn_id in enumerate("ab")),
        *(("4", "b", -lag, txn_id) for lag, txn_id in enumerate("ba")),
        *(("4", "c", -lag, txn_id) for lag, txn_id in enumerate("cba")),
        ("0", None, None, None),
    ]
    assert_rows_equal(
        result_df.select("event_type", "anchor_id", "step", "transaction_id"), expected
    )
