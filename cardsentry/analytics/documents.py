"""Reports on blacklist exposure, replaced passports, and expiring passports and accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, when

from cardsentry.fraud.operations import select_operations
from cardsentry.fraud.owners import (
    Versions,
    select_owner_columns,
    get_card_owners,
    get_first_blacklist_entries,
    with_blacklist_entry,
)
from cardsentry.functions.banking import to_money_total, is_successful
from cardsentry.functions.times import start_of_day
from cardsentry.functions.versions import is_live, is_open
from cardsentry.operators.joins import lookup
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    BLACKLIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TRANSACTIONS,
)
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource


def compute_blacklist_exposure(tables: TableSource) -> DataFrame:
    """Aggregate successful operations before and since blacklisting, per client-held passport."""
    blacklist = get_first_blacklist_entries(tables.read(BLACKLIST))
    client_passports = (
        select_owner_columns(Versions.ANY.read(tables, CLIENTS_HIST))
        .select("passport")
        .distinct()
    )
    cards = get_card_owners(tables).select("card_num", "passport").distinct()
    cards = materialize(lookup(cards, blacklist, "passport"))

    amount = col("amount")
    is_blacklisted = col("since")
    operations = select_operations(tables.read(TRANSACTIONS), ["amount", "oper_result"])
    totals = (
        lookup(operations.where(is_successful()), cards, "card_num")
        .withColumn("since", col("transaction_date") >= start_of_day("first_entry"))
        .select("passport", "transaction_id", "amount", "since")
        .distinct()
        .groupBy("passport")
        .agg(
            count_if(~is_blacklisted).alias("ops_before"),
            to_money_total(F.sum(when(~is_blacklisted, amount))).alias("amount_before"),
            count_if(is_blacklisted).alias("ops_since"),
            to_money_total(F.sum(when(is_blacklisted, amount))).alias("amount_since"),
        )
    )
    return (
        blacklist.join(client_passports, "passport", "left_semi")
        .join(totals, "passport", "left")
        .fillna(0)
    )


def find_formerly_blacklisted_clients(tables: TableSource) -> DataFrame:
    """Find current clients who previously held a blacklisted passport but no longer hold one."""
    versions = with_blacklist_entry(
        select_owner_columns(tables.read(CLIENTS_HIST)), tables
    )
    is_blacklisted = col("first_entry").isNotNull()
    non_blacklisted_clients = (
        versions.where(is_open())
        .groupBy("client")
        .agg((bool_or(is_live()) & ~bool_or(is_blacklisted)).alias("escapes"))
        .where("escapes")
    )
    former_passports = (
        versions.where(is_blacklisted & ~is_open())
        .groupBy("client", "passport", "first_entry")
        .agg(F.max("effective_to").alias("held_until"))
    )
    return lookup(
        former_passports, non_blacklisted_clients, "client", "left_semi"
    ).select(
        col("client").alias("client_id"),
        col("passport").alias("former_passport"),
        "first_entry",
        "held_until",
        (start_of_day("first_entry") <= col("held_until")).alias("listed_while_held"),
    )


def find_expiring_documents(
    tables: TableSource, start_date: date, end_date: date
) -> DataFrame:
    """Find current passports and accounts expiring in a date range, with their holders' activity.

    Each transaction has one card, so the fact table is filtered to those holders' cards and then
    pre-aggregated to one row per card.
    """
    cards, accounts, clients = (
        Versions.CURRENT.read(tables, table)
        for table in (CARDS_HIST, ACCOUNTS_HIST, CLIENTS_HIST)
    )
    cards = cards.select("account", "card_num").distinct()
    client_cards = lookup(
        accounts.select("account", "client").distinct(), cards, "account"
    )

    documents = (
        clients.selectExpr("'passport'", "client_id", "passport_valid_to")
        .union(accounts.selectExpr("'account'", "account", "valid_to"))
        .toDF("kind", "holder", "expires_on")
        .where(col("expires_on").between(start_date, end_date))
        .distinct()
    )
    holder_cards = (
        client_cards.selectExpr("'passport' AS kind", "client AS holder", "card_num")
        .union(cards.selectExpr("'account'", "account", "card_num"))
        .distinct()
    )
    holder_cards = materialize(
        lookup(holder_cards, documents, ["kind", "holder"], "left_semi")
    )
    card_activity = (
        lookup(
            tables.read(TRANSACTIONS),
            holder_cards.select("card_num"),
            "card_num",
            "left_semi",
        )
        .groupBy("card_num")
        .agg(
            count_distinct("transaction_id").alias("transactions"),
            F.max("transaction_date").alias("last_used"),
        )
    )
    holder_activity = (
        lookup(holder_cards, card_activity, "card_num")
        .groupBy("kind", "holder")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max("last_used").alias("last_used"),
        )
    )
    return documents.join(holder_activity, ["kind", "holder"], "left").fillna(
        {"transactions": 0}
    )
