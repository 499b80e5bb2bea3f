"""Temporal queries on history tables: point-in-time snapshots, ownership periods, change logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cardsentry.functions.times import timestamp_ntz_lit
from cardsentry.functions.versions import covers, explode_column_diffs, is_live
from cardsentry.history.dimensions import Dimension
from cardsentry.operators.intervals import intersect_versions, merge_intervals
from cardsentry.operators.joins import lookup
from cardsentry.operators.picks import keep_last_per_key
from cardsentry.operators.sequences import Sequencer
from cardsentry.schemas import ACCOUNTS_HIST, CARDS_HIST, CLIENTS_HIST, Table
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource


def get_cards_as_of(tables: TableSource, as_of: datetime) -> DataFrame:
    """Return each card's account, client and passport at `as_of`, with nulls where unmatched."""

    def read_as_of(table: Table, *columns: str) -> DataFrame:
        versions = tables.read(table).where(
            is_live() & covers(timestamp_ntz_lit(as_of))
        )
        return versions.selectExpr(*columns).distinct()

    client_columns = ["passport_num", "passport_valid_to", "phone"]
    cards = read_as_of(CARDS_HIST, "card_num", "account").where("card_num IS NOT NULL")
    accounts = read_as_of(ACCOUNTS_HIST, "account", "valid_to", "client")
    clients = read_as_of(CLIENTS_HIST, "client_id AS client", *client_columns)
    return lookup(lookup(cards, accounts, "account", "left"), clients, "client", "left")


def build_ownership_periods(tables: TableSource) -> DataFrame:
    """Return the contiguous periods when a card belonged to one account, client and passport."""

    def read_live_versions(table: Table, *columns: str) -> DataFrame:
        versions = tables.read(table).where(is_live())
        return versions.selectExpr(
            *columns, "effective_from", "effective_to"
        ).distinct()

    cards = read_live_versions(CARDS_HIST, "card_num", "account").where(
        "card_num IS NOT NULL"
    )
    accounts = read_live_versions(ACCOUNTS_HIST, "account", "client AS client_id")
    clients = read_live_versions(CLIENTS_HIST, "client_id", "passport_num")
    card_accounts = intersect_versions(cards, accounts, "account")
    intervals = materialize(intersect_versions(card_accounts, clients, "client_id"))

    ownership_keys = ["card_num", "account", "client_id", "passport_num"]
    sequencer = Sequencer.fit(
        intervals, ownership_keys, ["effective_from", "effective_to"]
    )
    periods = merge_intervals(intervals.distinct(), sequencer, "effective_to", 1)
    return periods.toDF(*ownership_keys, "valid_from", "valid_until")


def build_change_log(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Return one row per column that changed between consecutive versions, including deletions."""
    key = dimension.key
    compared_columns = [*dimension.attributes, "deleted_flg"]
    versions = keep_last_per_key(history, [key, "effective_from"], ["effective_to"])
    return (
        Sequencer.fit(history, [key], ["effective_from"])
        .with_previous(versions, compared_columns)
        .where("prev1.deleted_flg IS NOT NULL")
        .withColumns(
            {"changed_at": col("effective_from"), "now": struct(compared_columns)}
        )
        .select(
            key, "changed_at", explode_column_diffs("prev1", "now", compared_columns)
        )
    )
