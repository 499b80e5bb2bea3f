"""Trace report entries, identified only by time, passport and rule, to source transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cardsentry.fraud.operations import build_card_sequencer
from cardsentry.fraud.owners import select_owner_columns
from cardsentry.fraud.rules import AmountProbing, ImpossibleTravel
from cardsentry.operators.joins import lookup, null_safe_anti_join, apply_bloom_filter
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TRANSACTION_COLUMNS,
    PUBLISHED_REPORT,
    TRANSACTIONS,
)
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource

REPORT_ENTRY_KEY = ["event_dt", "passport", "event_type"]
# Maximum number of cards a passport can have for its entries to be joined to all of them.
CARD_SKEW_THRESHOLD = 8


def trace_report_evidence(tables: TableSource) -> DataFrame:
    """Return one row per distinct report entry, anchor transaction and evidence step.

    An anchor (step 0) is a transaction at the entry's time on any card ever linked to its passport.
    Impossible-travel entries add the card's next transaction, and amount-probing entries add the
    previous three. An entry with no anchor yields one row with nulls from `anchor_id` onward.
    """
    entries_df = materialize(
        tables.read(PUBLISHED_REPORT).select(*REPORT_ENTRY_KEY).distinct()
    )
    passport_cards_df = materialize(
        apply_bloom_filter(_get_cards_by_passport(tables), entries_df, "passport")
    )
    transactions_df = tables.read(TRANSACTIONS).select(*TRANSACTION_COLUMNS)

    events_df = transactions_df.withColumn("event_dt", col("transaction_date"))
    anchors_df = _join_with_prefilter(
        events_df,
        materialize(_find_candidate_cards(entries_df, passport_cards_df, events_df)),
        "card_num",
        "event_dt",
    )
    anchors_df = anchors_df.selectExpr(
        *REPORT_ENTRY_KEY,
        "transaction_id AS anchor_id",
        "0 AS step",
        *TRANSACTION_COLUMNS,
    )
    anchors_df = materialize(anchors_df.distinct())
    evidence_df = anchors_df.unionByName(_neighbours(transactions_df, anchors_df))
    return evidence_df.unionByName(
        null_safe_anti_join(entries_df, anchors_df), allowMissingColumns=True
    )


def _get_cards_by_passport(tables: TableSource) -> DataFrame:
    """Return distinct passport-card pairs across all versions, including closed or deleted ones."""
    clients_df = (
        select_owner_columns(tables.read(CLIENTS_HIST))
        .select("passport", "client")
        .distinct()
    )
    accounts_df = tables.read(ACCOUNTS_HIST).select("client", "account").distinct()
    cards_df = tables.read(CARDS_HIST).select("account", "card_num").distinct()
    joined_df = lookup(lookup(accounts_df, clients_df, "client"), cards_df, "account")
    return joined_df.select("passport", "card_num").distinct()


def _join_with_prefilter(
    large_df: DataFrame, small_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Inner join after applying a Bloom filter to `large_df` to reduce the shuffle."""
    return lookup(
        apply_bloom_filter(large_df, small_df, *join_keys), small_df, join_keys
    )


def _find_candidate_cards(
    entries_df: DataFrame, passport_cards_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Pair each report entry with the cards that could have its anchor transactions.

    A passport with many cards also has many entries, so joining on passport alone is quadratic.
    These skewed passports are also joined on their cards' transaction times.
    """
    skewed_keys_df = (
        passport_cards_df.groupBy("passport")
        .count()
        .where(col("count") > CARD_SKEW_THRESHOLD)
    )
    regular_df, skewed_df = (
        lookup(passport_cards_df, skewed_keys_df, "passport", how)
        for how in ("left_anti", "left_semi")
    )
    skewed_events_df = _join_with_prefilter(
        events_df.select("card_num", "event_dt"), materialize(skewed_df), "card_num"
    )
    skewed_matches_df = _join_with_prefilter(
        skewed_events_df, entries_df, "passport", "event_dt"
    ).distinct()
    return lookup(entries_df, regular_df, "passport").unionByName(skewed_matches_df)


def _neighbours(transactions_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return the non-anchor steps. Only cards with travel or probing anchors are sorted, once."""
    travel_type = ImpossibleTravel.event_type
    probing_type = AmountProbing.event_type
    anchors_df = anchors_df.where(col("event_type").isin(travel_type, probing_type))
    anchor_keys_df = anchors_df.select(*REPORT_ENTRY_KEY, "card_num").distinct()
    transactions_df = materialize(
        apply_bloom_filter(transactions_df, anchors_df, "card_num")
    )
    sequencer = build_card_sequencer(transactions_df)
    lagged_df = sequencer.with_previous(
        sequencer.without_piles(transactions_df),
        TRANSACTION_COLUMNS,
        AmountProbing.lookback,
        drop_copies=True,
    )

    def build_candidate(
        event_type: str, anchor: Column, steps: dict[int, Column]
    ) -> Column:
        step_structs = (
            struct(lit(n).alias("step"), row.alias("shown")) for n, row in steps.items()
        )
        return struct(
            lit(event_type).alias("event_type"),
            anchor["transaction_date"].alias("event_dt"),
            anchor["transaction_id"].alias("anchor_id"),
            array(*step_structs).alias("steps"),
        )

    # Each row yields two candidates: the successor of a travel anchor, and a probing anchor.
    current_row = struct(*TRANSACTION_COLUMNS)
    previous_rows = {-n: col(f"prev{n}") for n in range(1, AmountProbing.lookback + 1)}
    candidates = array(
        build_candidate(travel_type, col("prev1"), {1: current_row}),
        build_candidate(probing_type, current_row, previous_rows),
    )
    join_keys = ["card_num", "event_dt", "event_type"]
    matched_df = _join_with_prefilter(
        lagged_df.select("card_num", inline(candidates)), anchor_keys_df, *join_keys
    )
    steps_df = matched_df.select(*REPORT_ENTRY_KEY, "anchor_id", inline("steps"))
    return (
        steps_df.where("shown.transaction_id IS NOT NULL")
        .select("*", "shown.*")
        .drop("shown")
    )
