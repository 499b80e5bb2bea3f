"""Count the alerts a naive SQL join of fact and history tables raises, to reconcile a migration.

Such a join fans out across duplicate transactions and matching card, account, client and terminal
rows, and its window functions treat the resulting duplicates as adjacent rows. This module avoids
the fan-out by aggregating each table to row counts and deriving the alert counts from those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    every,
    expr,
    lit,
    stack,
    struct,
    when,
)

from cardsentry.fraud.operations import build_card_sequencer
from cardsentry.fraud.owners import PERSON_COLUMNS, Versions, select_owner_columns
from cardsentry.fraud.rules import (
    DOCUMENT_RULES,
    AmountProbing,
    BlacklistedPassport,
    ImpossibleTravel,
)
from cardsentry.fraud.screening import generate_alerts
from cardsentry.functions.banking import is_card_present, indicator
from cardsentry.functions.times import calendar_date
from cardsentry.operators.copies import count_copies
from cardsentry.operators.joins import lookup
from cardsentry.operators.picks import keep_first_per_key
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    BLACKLIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TRANSACTION_COLUMNS,
    REPORT_COLUMNS,
    TERMINALS_HIST,
    TRANSACTIONS,
)
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource


def compute_alerts_with_duplicate_counts(tables: TableSource) -> DataFrame:
    """Return each distinct report row with the number of `copies` the naive join would produce."""
    transactions = tables.read(TRANSACTIONS)
    path_counts = materialize(_count_join_paths(tables))
    document_alerts = _compute_document_alerts(transactions, path_counts)
    sequence_alerts = _compute_sequence_alerts(
        transactions, path_counts, tables.read(TERMINALS_HIST)
    )
    alerts = document_alerts.union(sequence_alerts)
    return alerts.groupBy(*REPORT_COLUMNS).agg(F.sum("copies").alias("copies"))


def _count_duplicates_by(df: DataFrame, count_column: str, *columns: str) -> DataFrame:
    return count_copies(df.select(*columns), count_column)


def _count_transaction_duplicates(transactions: DataFrame) -> DataFrame:
    return _count_duplicates_by(
        transactions.where("card_num IS NOT NULL"), "rows", *TRANSACTION_COLUMNS
    )


def _count_join_paths(tables: TableSource) -> DataFrame:
    """Count join `paths` and blacklist `listings` per card, owner and expiry dates."""
    owner_columns = [*PERSON_COLUMNS, "passport_valid_to"]
    clients = select_owner_columns(Versions.ANY.read(tables, CLIENTS_HIST))
    accounts = _count_duplicates_by(
        tables.read(ACCOUNTS_HIST), "accounts", "account", "client", "valid_to"
    )
    account_holders = lookup(
        accounts,
        _count_duplicates_by(clients, "clients", "client", *owner_columns),
        "client",
    )
    cards = _count_duplicates_by(
        tables.read(CARDS_HIST), "cards", "card_num", "account"
    )
    path_counts = (
        lookup(cards, account_holders, "account")
        .groupBy("card_num", *owner_columns, "valid_to")
        .agg(expr("sum(cards * accounts * clients) AS paths"))
    )
    blacklist_counts = (
        tables.read(BLACKLIST)
        .groupBy(col("passport_num").alias("passport"))
        .agg(F.min("entry_date").alias("first_entry"), F.count("*").alias("listings"))
    )
    return lookup(path_counts, blacklist_counts, "passport", "left")


def _compute_document_alerts(
    transactions: DataFrame, path_counts: DataFrame
) -> DataFrame:
    enriched = lookup(
        _count_transaction_duplicates(transactions), path_counts, "card_num"
    )
    alerts_per_path = when(
        col("event_type") == BlacklistedPassport.event_type, col("listings")
    )
    alerts = generate_alerts(
        enriched, DOCUMENT_RULES, keep=["rows", "paths", "listings"]
    )
    duplicate_count = col("rows") * col("paths") * alerts_per_path.otherwise(1)
    return alerts.select(*REPORT_COLUMNS, duplicate_count.alias("copies"))


def _compute_sequence_alerts(
    transactions: DataFrame, path_counts: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Count the impossible-travel and amount-probing alerts that the naive join would raise.

    A transaction's duplicates form a block, sorted by city and then owner, nulls last. Travel
    fires within a block at each change of city, and between two blocks if the city changes at
    their boundary. Probing needs four different amounts, so its two middle blocks must be single
    rows. Each alert fires on a city's first row, so it is attributed to the card's first owner.
    """
    city = col("terminal_city")
    terminal_stats = terminals.groupBy(col("terminal_id").alias("terminal")).agg(
        F.count("*").alias("versions"),
        count_distinct(city).alias("cities"),
        F.min(city).alias("first_city"),
        when(every(city.isNotNull()), F.max(city)).alias("terminal_city"),
    )
    blocks = lookup(
        _count_transaction_duplicates(transactions), terminal_stats, "terminal", "left"
    ).withColumn("single", expr("rows = 1 AND coalesce(versions, 1) = 1"))

    # Previous blocks keep their last city; the current block then switches to its first city.
    sequencer = build_card_sequencer(transactions)
    lag_columns = [
        "transaction_date",
        "amount",
        "oper_result",
        "terminal_city",
        "single",
    ]
    blocks = sequencer.with_previous(blocks, lag_columns, AmountProbing.lookback)
    blocks = blocks.withColumn("terminal_city", col("first_city"))

    travel = ImpossibleTravel()
    probing = AmountProbing()
    transaction_time = col("transaction_date")
    has_no_fanout = expr("paths = 1 AND prev1.single AND prev2.single")
    alert_specs = [
        (travel, transaction_time, indicator(is_card_present()) * (col("cities") - 1)),
        (travel, travel.event_time(), indicator(travel.fires())),
        (probing, transaction_time, indicator(probing.fires() & has_no_fanout)),
    ]
    stack_args = (
        arg
        for rule, event_time, count in alert_specs
        for arg in (lit(rule.event_type), event_time, count)
    )
    alerts = stack(lit(len(alert_specs)), *stack_args).alias(
        "event_type", "event_dt", "copies"
    )
    return (
        sequencer.join(blocks, _get_first_owner_per_card(path_counts))
        .select(*PERSON_COLUMNS, alerts)
        .where("copies > 0")
        .withColumn("report_dt", calendar_date("event_dt"))
        .select(*REPORT_COLUMNS, "copies")
    )


def _get_first_owner_per_card(path_counts: DataFrame) -> DataFrame:
    """Return each card's first owner in sort order (nulls last) and the card's total `paths`."""
    nulls_last_key = struct(
        *(part for c in PERSON_COLUMNS for part in (col(c).isNull(), col(c)))
    )
    owners = path_counts.select(
        "card_num", *PERSON_COLUMNS, nulls_last_key.alias("place")
    )
    totals = path_counts.groupBy("card_num").agg(F.sum("paths").alias("paths"))
    return (
        keep_first_per_key(owners, ["card_num"], ["place"])
        .drop("place")
        .join(totals, "card_num")
    )
