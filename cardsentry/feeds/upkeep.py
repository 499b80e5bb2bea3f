"""Deduplicate and profile the two fact tables, which contain duplicates from earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff

from cardsentry.functions.banking import to_money_total
from cardsentry.functions.times import calendar_date
from cardsentry.functions.versions import is_open
from cardsentry.operators.copies import count_copies
from cardsentry.schemas import TRANSACTIONS, Table

DISTINCT_TRANSACTIONS = Table(
    "distinct_transactions",
    TRANSACTIONS.types | {"copies": "bigint", "transaction_day": "date"},
    day_column="transaction_day",
)


def drop_duplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return one row per transaction, with its occurrence count and transaction day."""
    return count_copies(transactions_df).withColumn(
        "transaction_day", calendar_date("transaction_date")
    )


def summarize_late_arrivals(transactions_df: DataFrame) -> DataFrame:
    """Compute control totals by file date and arrival delay in days."""
    days_late = datediff("file_date", calendar_date("transaction_date")).alias(
        "days_late"
    )
    arrivals_df = transactions_df.select(
        "transaction_id", "file_date", days_late, "card_num", "amount"
    )
    return (
        count_copies(arrivals_df)
        .groupBy("file_date", "days_late")
        .agg(
            F.sum("copies").alias("loaded_rows"),
            count("*").alias("transactions"),
            count_distinct("card_num").alias("cards"),
            to_money_total(F.sum("amount")).alias("total_amount"),
        )
    )


def build_consolidated_blacklist(
    blacklist_df: DataFrame, clients_df: DataFrame
) -> DataFrame:
    """Summarize the entries per blacklisted passport and count its holders with an open version."""
    entries_df = (
        blacklist_df.where("passport_num IS NOT NULL")
        .groupBy("passport_num")
        .agg(
            F.min("entry_date").alias("first_entry"),
            F.max("entry_date").alias("last_entry"),
            count_distinct("entry_date").alias("entry_days"),
            count("*").alias("entry_rows"),
        )
    )
    holder_counts_df = (
        clients_df.where(is_open())
        .groupBy("passport_num")
        .agg(count_distinct("client_id").alias("holders"))
    )
    return entries_df.join(holder_counts_df, "passport_num", "left").fillna(
        {"holders": 0}
    )
