"""Terminal risk reports, based on alert counts and on fraud that follows a terminal's use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, lit, row_number

from cardsentry.fraud.operations import (
    build_card_sequencer,
    select_operations,
    with_previous_operations,
)
from cardsentry.fraud.owners import get_card_owners, get_terminal_cities
from cardsentry.fraud.rules import SEQUENCE_RULES
from cardsentry.fraud.screening import any_fires
from cardsentry.functions.times import DAY_S, seconds_between
from cardsentry.operators.joins import lookup
from cardsentry.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from cardsentry.sources.tables import TableSource


def rank_terminals_by_risk(tables: TableSource, top_n: int = 10) -> DataFrame:
    """Return each city's top terminals by travel and probing alerts; lower volume breaks ties."""
    transactions = tables.read(TRANSACTIONS)
    sequencer = build_card_sequencer(transactions)
    lookback = max(rule.lookback for rule in SEQUENCE_RULES)
    cities = get_terminal_cities(tables)
    operations = with_previous_operations(
        transactions, list(TRANSACTION_COLUMNS), cities, sequencer, lookback
    )
    owned_cards = (
        get_card_owners(tables)
        .select("card_num", lit(True).alias("has_owner"))
        .distinct()
    )
    flagged_count = count_if(col("has_owner") & any_fires(SEQUENCE_RULES))

    city_window = Window.partitionBy("terminal_city")
    rank_window = city_window.orderBy(desc("flagged"), "transactions", "terminal")
    return (
        sequencer.join(operations, owned_cards, "left")
        .groupBy("terminal_city", "terminal")
        .agg(count("*").alias("transactions"), flagged_count.alias("flagged"))
        .where("terminal_city IS NOT NULL AND flagged > 0")
        # Spark applies this limit per task before the shuffle, so large cities do not cause skew.
        .withColumn("city_rank", row_number().over(rank_window))
        .where(col("city_rank") <= top_n)
        .selectExpr(
            "terminal_city",
            "city_rank",
            "terminal AS terminal_id",
            "transactions",
            "flagged",
            "flagged / transactions AS flagged_share",
        )
    )


def find_suspected_skimming_terminals(
    transactions: DataFrame, window_s: int = 7 * DAY_S, min_victims: int = 2
) -> DataFrame:
    """Return each terminal's share of cards used shortly before their first confirmed fraud."""
    first_frauds = (
        transactions.where("confirmed_fraud")
        .groupBy("card_num")
        .agg(F.min("transaction_date").alias("first_fraud"))
    )
    operations = select_operations(transactions, ["terminal"]).dropna(
        subset=["card_num", "terminal"]
    )
    precedes_fraud = seconds_between("transaction_date", "first_fraud").between(
        1, window_s
    )
    return (
        lookup(operations, first_frauds, "card_num", "left")
        .groupBy("terminal", "card_num")
        .agg(bool_or(precedes_fraud).alias("is_victim"))
        .groupBy("terminal")
        .agg(count_if("is_victim").alias("victim_cards"), count("*").alias("all_cards"))
        .where(col("victim_cards") >= min_victims)
        .withColumn("victim_share", col("victim_cards") / col("all_cards"))
    )
