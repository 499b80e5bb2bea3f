"""Enrich transactions with dimension attributes and find those with unresolved references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from cardsentry.fraud.operations import select_operations
from cardsentry.fraud.owners import (
    Versions,
    select_owner_columns,
    get_terminal_cities,
    with_blacklist_entry,
)
from cardsentry.history.current import get_current_versions
from cardsentry.operators.joins import hint_hash_join, lookup
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TERMINALS_HIST,
    TRANSACTIONS,
    Table,
)
from cardsentry.sources.tables import TableSource


def enrich_transactions(tables: TableSource) -> DataFrame:
    """Add the current account, owner, terminal and blacklist flag to each distinct transaction."""

    def read_current(history_table: Table, key: str) -> DataFrame:
        return get_current_versions(tables.read(history_table), key).drop(
            "effective_from"
        )

    clients_df = select_owner_columns(
        read_current(CLIENTS_HIST, "client_id")
    ).withColumn("client_id", col("client"))
    clients_df = with_blacklist_entry(clients_df, tables)
    accounts_df = lookup(
        read_current(ACCOUNTS_HIST, "account"), clients_df, "client", "left"
    )
    cards_df = lookup(
        read_current(CARDS_HIST, "card_num"), accounts_df, "account", "left"
    )
    terminals_df = read_current(TERMINALS_HIST, "terminal_id").withColumnRenamed(
        "terminal_id", "terminal"
    )

    fact_columns = ["transaction_id", "transaction_date", "amount", "card_num"]
    transactions_df = (
        tables.read(TRANSACTIONS).select(*fact_columns, "terminal").distinct()
    )
    with_terminal_df = lookup(transactions_df, terminals_df, "terminal", "left")
    return lookup(with_terminal_df, cards_df, "card_num", "left").selectExpr(
        *fact_columns,
        "account",
        "valid_to AS account_valid_to",
        "client_id",
        "passport",
        "phone",
        "fio",
        "terminal_type",
        "terminal_city",
        "first_entry IS NOT NULL AS blacklisted",
    )


def find_unresolved_transactions(tables: TableSource) -> DataFrame:
    """Return transactions missing an owner or a city, with the first lookup that failed."""
    matched = lit(True)
    clients_df = select_owner_columns(Versions.ANY.read(tables, CLIENTS_HIST))
    clients_df = clients_df.select("client", matched.alias("has_client")).distinct()
    accounts_df = (
        lookup(tables.read(ACCOUNTS_HIST), clients_df, "client", "left")
        .groupBy("account")
        .agg(bool_or("has_client").alias("has_client"), matched.alias("has_account"))
    )
    cards_df = (
        lookup(tables.read(CARDS_HIST), accounts_df, "account", "left")
        .groupBy("card_num")
        .agg(*(bool_or(c).alias(c) for c in ("has_client", "has_account")))
        .withColumn("has_card", matched)
    )
    terminals_df = get_terminal_cities(tables).withColumn("has_terminal", matched)

    def get_first_null_reason(**columns: str) -> Column:
        return coalesce(*(when(isnull(c), reason) for reason, c in columns.items()))

    owner_problem = get_first_null_reason(
        no_card="card_num",
        unknown_card="has_card",
        unknown_account="has_account",
        no_open_client="has_client",
    )
    terminal_problem = get_first_null_reason(
        no_terminal="terminal", unknown_terminal="has_terminal", no_city="terminal_city"
    )
    transactions_df = select_operations(tables.read(TRANSACTIONS), ["terminal"])
    with_terminal_df = lookup(transactions_df, terminals_df, "terminal", "left")
    return (
        lookup(
            with_terminal_df,
            hint_hash_join(cards_df, tables.read(CARDS_HIST).count()),
            "card_num",
            "left",
        )
        .withColumns(
            {"owner_problem": owner_problem, "terminal_problem": terminal_problem}
        )
        .where("owner_problem IS NOT NULL OR terminal_problem IS NOT NULL")
        .select(
            "transaction_id",
            "card_num",
            "terminal",
            "owner_problem",
            "terminal_problem",
        )
        .distinct()
    )
