"""Parse transaction files: a header, then seven unquoted fields per line, with a decimal comma."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split, struct, translate, when

from cardsentry.feeds.feed import Feed
from cardsentry.functions.versions import explode_column_diffs
from cardsentry.operators.joins import lookup, apply_bloom_filter
from cardsentry.operators.picks import keep_first_per_key
from cardsentry.schemas import MONEY, TRANSACTION_COLUMNS, TIME, TRANSACTIONS
from cardsentry.sources.landing import Landing

# Accepted timestamp and amount formats. Casting alone would also accept "12.50" or "1e3".
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
AMOUNT_PATTERN = r"\A-?\d{1,16}(,\d{1,2})?\z"

# When valid lines share a transaction ID, keep the first in this sort order.
DEDUP_ORDER = ["file_date", "file_path", "line_no"]


class TransactionsFeed(Feed):
    """Feed for `transactions_DDMMYYYY.txt`. Appends one fact table row per transaction ID."""

    name = "transactions"
    table = TRANSACTIONS

    def parse(self, landing: Landing) -> DataFrame:
        split_df = (
            landing.lines()
            .where("line_no > 1")
            .withColumn("fields", split("line", ";"))
        )
        raw_df = split_df.selectExpr(
            "*",
            *(
                f"nullif(get(fields, {i}), '') AS {name}"
                for i, name in enumerate(TRANSACTION_COLUMNS)
            ),
        )

        raw_timestamp = col("transaction_date")
        raw_amount = col("amount")
        timestamp = when(
            raw_timestamp.rlike(TIMESTAMP_PATTERN), raw_timestamp.try_cast(TIME)
        )
        amount = translate(raw_amount, ",", ".").try_cast(MONEY)
        reason = (
            when(size("fields") != len(TRANSACTION_COLUMNS), "field_count")
            .when(col("transaction_id").isNull(), "missing_id")
            .when(timestamp.isNull(), "bad_time")
            .when(~raw_amount.rlike(AMOUNT_PATTERN), "bad_amount")
        )
        typed_df = raw_df.withColumns(
            {"transaction_date": timestamp, "amount": amount, "reason": reason}
        )
        return typed_df.selectExpr(
            *DEDUP_ORDER,
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
            *TRANSACTION_COLUMNS,
            "CAST(NULL AS BOOLEAN) AS confirmed_fraud",
        )

    def unseen(self, valid_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        candidate_ids_df = prefilter_by_ids(
            existing_df.select("transaction_id"), valid_df
        )
        existing_ids_df = lookup(
            candidate_ids_df, valid_df, "transaction_id", "left_semi"
        ).distinct()
        return deduplicate_lines(valid_df).join(
            existing_ids_df, "transaction_id", "left_anti"
        )


def deduplicate_lines(valid_df: DataFrame) -> DataFrame:
    """Keep the first line for each transaction ID, ordered by `DEDUP_ORDER`."""
    return keep_first_per_key(
        valid_df.drop("reason", "line"), ["transaction_id"], DEDUP_ORDER
    )


def filter_by_id_range(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing rows with an ID between the minimum and maximum incoming IDs.

    IDs are roughly chronological, so Parquet statistics let this filter skip most historical data.
    """
    min_id, max_id = incoming_df.agg(
        F.min("transaction_id"), F.max("transaction_id")
    ).first()
    return existing_df.where(col("transaction_id").between(min_id, max_id))


def prefilter_by_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter existing rows to the incoming IDs without a shuffle. May keep some false positives."""
    return apply_bloom_filter(
        filter_by_id_range(existing_df, incoming_df), incoming_df, "transaction_id"
    )


def find_conflicting_lines(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each field where a parsed line differs from the row a load would retain for its ID.

    A load silently drops lines with a duplicate ID. This is correct for redelivered lines, but it
    loses corrections and transactions from other branches with colliding IDs.
    """
    valid_df = parsed_df.where("reason IS NULL")
    value_columns = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]
    in_range_df = (
        filter_by_id_range(existing_df, valid_df)
        .select(*TRANSACTION_COLUMNS)
        .distinct()
    )
    retained_df = in_range_df.union(
        TransactionsFeed().unseen(valid_df, existing_df).select(*TRANSACTION_COLUMNS)
    )
    id_columns = ["file_path", "line_no", "transaction_id"]
    joined_df = lookup(
        valid_df.select(*id_columns, struct(value_columns).alias("sent")),
        retained_df.select("transaction_id", struct(value_columns).alias("kept")),
        "transaction_id",
    )
    conflicts_df = joined_df.select(
        *id_columns, explode_column_diffs("kept", "sent", value_columns)
    )
    return conflicts_df.withColumnsRenamed(
        {"old_value": "kept_value", "new_value": "dropped_value"}
    )
