"""Resolve card owners and terminal cities from the dimension history tables.

The card, account and client dimensions are joined and aggregated first, so the much larger
transaction fact table is joined only once and never fans out across versions.
"""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsentry.functions.banking import full_name
from cardsentry.functions.versions import covers, is_current, is_live, is_open
from cardsentry.operators.intervals import (
    intersect_versions,
    resolve_overlapping_versions,
)
from cardsentry.operators.joins import hint_hash_join, lookup
from cardsentry.operators.picks import keep_last_per_key
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    BLACKLIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TERMINALS_HIST,
    Table,
)
from cardsentry.sources.tables import TableSource

PERSON_COLUMNS = ["passport", "fio", "phone"]


class Versions(Enum):
    """Policy for selecting the dimension versions that a transaction is joined to."""

    # Every card, account and terminal version, and the open client versions; flags are ignored.
    ANY = "any"
    # Only versions that are open and not deleted.
    CURRENT = "current"
    # Only non-deleted versions that were valid at transaction time (point-in-time join).
    AS_OF = "as_of"

    def read(self, tables: TableSource, history: Table) -> DataFrame:
        """Read the rows of `history` that are eligible under this policy."""
        versions = tables.read(history)
        if self is Versions.CURRENT:
            return versions.where(is_current())
        if self is Versions.AS_OF:
            return versions.where(is_live())
        return versions.where(is_open()) if history == CLIENTS_HIST else versions

    @property
    def period(self) -> list[str]:
        """The validity period columns for owners and cities; empty except under `AS_OF`."""
        return ["effective_from", "effective_to"] if self is Versions.AS_OF else []


def select_owner_columns(clients: DataFrame) -> DataFrame:
    """Rename client columns to match the alert schema and the accounts join key, and add `fio`."""
    renamed = clients.withColumnsRenamed(
        {"client_id": "client", "passport_num": "passport"}
    )
    return renamed.withColumn("fio", full_name())


def get_card_owners(
    tables: TableSource, versions: Versions = Versions.ANY
) -> DataFrame:
    """Return one row per card and owner, and per validity period under `AS_OF`.

    `passport_valid_to` and the account's `valid_to` are the earliest across all join paths from
    the card to the owner, since one expired document is enough for an alert.
    """
    period_columns = versions.period
    passport_expiry = F.min("passport_valid_to").alias("passport_valid_to")
    account_expiry = F.min("valid_to").alias("valid_to")

    cards = (
        versions.read(tables, CARDS_HIST)
        .select("card_num", "account", *period_columns)
        .distinct()
    )
    accounts = versions.read(tables, ACCOUNTS_HIST).groupBy(
        "account", "client", *period_columns
    )
    clients = select_owner_columns(versions.read(tables, CLIENTS_HIST)).groupBy(
        "client", *PERSON_COLUMNS, *period_columns
    )

    join_fn = intersect_versions if period_columns else lookup
    account_holders = join_fn(
        accounts.agg(account_expiry), clients.agg(passport_expiry), "client"
    )
    card_owners = join_fn(
        cards.where("card_num IS NOT NULL"), account_holders, "account"
    )
    return card_owners.groupBy("card_num", *PERSON_COLUMNS, *period_columns).agg(
        passport_expiry, account_expiry
    )


def get_first_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted `passport`, with its earliest entry date as `first_entry`."""
    entries = blacklist.withColumnRenamed("passport_num", "passport").where(
        "passport IS NOT NULL"
    )
    return entries.groupBy("passport").agg(F.min("entry_date").alias("first_entry"))


def with_blacklist_entry(owners: DataFrame, tables: TableSource) -> DataFrame:
    """Add the `first_entry` date for each row's passport, or null if it is not blacklisted."""
    return lookup(
        owners, get_first_blacklist_entries(tables.read(BLACKLIST)), "passport", "left"
    )


def get_terminal_cities(
    tables: TableSource, versions: Versions = Versions.ANY
) -> DataFrame:
    """Return one `terminal_city` per `terminal`, and per non-overlapping period under `AS_OF`.

    Uses the eligible version with the latest `effective_from`, breaking ties by the greatest city.
    """
    terminals = versions.read(tables, TERMINALS_HIST).withColumnRenamed(
        "terminal_id", "terminal"
    )
    if versions.period:
        return resolve_overlapping_versions(terminals, "terminal", "terminal_city")
    city_versions = terminals.select("terminal", "effective_from", "terminal_city")
    cities = keep_last_per_key(city_versions, ["terminal"], ["effective_from"]).drop(
        "effective_from"
    )
    return hint_hash_join(cities, terminals.count())


def with_city(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Left join `terminal_city` from `get_terminal_cities` without duplicating transactions."""
    in_period = (
        covers(col("transaction_date")) if "effective_from" in cities.columns else None
    )
    joined = lookup(transactions, cities, "terminal", "left", in_period)
    return joined.drop("effective_from", "effective_to")
