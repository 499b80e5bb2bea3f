"""Streaming burst detection: windowed reject counts per terminal, and sessions per card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from cardsentry.fraud.operations import build_card_sequencer
from cardsentry.functions.banking import (
    to_money_total,
    is_cash_out,
    is_rejected,
    indicator,
)
from cardsentry.functions.times import calendar_date, epoch_seconds
from cardsentry.operators.intervals import merge_intervals
from cardsentry.operators.sequences import Sequencer
from cardsentry.schemas import MONEY, MONEY_TOTAL, TIME, Table
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.keyed import Horizon, KeyedJob


class TerminalRejects(KeyedJob):
    """Maintains the sliding windows in which a terminal has at least `min_rejects` rejects."""

    name = "terminal_rejects"
    key = "terminal"
    columns = ("amount", "oper_result")
    table = Table(
        name,
        {
            "terminal": "string",
            "window_start": TIME,
            "operations": "bigint",
            "rejects": "bigint",
            "max_rejected": MONEY,
            "window_day": "date",
        },
        day_column="window_day",
    )

    def __init__(
        self,
        warehouse: Warehouse,
        length_s: int = 1200,
        step_s: int = 600,
        min_rejects: int = 3,
    ):
        super().__init__(warehouse)
        self.length_s = length_s
        self.step_s = step_s
        self.min_rejects = min_rejects

    def revise(self, new_df: DataFrame, horizon: Horizon, token: str) -> None:
        lookback = horizon.moved_back(self.length_s)
        window = F.window(
            "transaction_date", f"{self.length_s} seconds", f"{self.step_s} seconds"
        )
        windows = (
            lookback.read(self.seen, "transaction_date")
            .groupBy("terminal", window["start"].alias("window_start"))
            .agg(
                count("*").alias("operations"),
                count_if(is_rejected()).alias("rejects"),
                F.max(when(is_rejected(), col("amount"))).alias("max_rejected"),
            )
            .where(col("rejects") >= self.min_rejects)
            .withColumn("window_day", calendar_date("window_start"))
        )
        lookback.revise(self.table, "window_start", windows, token)

    def result(self) -> DataFrame:
        return super().result().drop("window_day")


class CardSessions(KeyedJob):
    """Maintains per-card sessions, in which consecutive operations are at most `gap_s` apart.

    New operations are merged into the stored sessions, so old transactions are not read again.
    """

    name = "card_sessions"
    key = "card_num"
    columns = ("amount", "oper_type", "oper_result")
    table = Table(
        name,
        {
            "card_num": "string",
            "session_start": TIME,
            "session_end": TIME,
            "operations": "bigint",
            "rejects": "bigint",
            "withdrawn": MONEY_TOTAL,
            "end_day": "date",
        },
        day_column="end_day",
    )

    def __init__(self, warehouse: Warehouse, gap_s: int = 1200):
        super().__init__(warehouse)
        self.gap_s = gap_s

    def revise(self, new_df: DataFrame, horizon: Horizon, token: str) -> None:
        events = new_df.select(
            "card_num",
            col("transaction_date").alias("session_start"),
            col("transaction_date").alias("session_end"),
            lit(1).alias("operations"),
            indicator(is_rejected()).alias("rejects"),
            to_money_total(when(is_cash_out(), col("amount"))).alias("withdrawn"),
        )
        totals = [
            F.sum(column).alias(column)
            for column in ("operations", "rejects", "withdrawn")
        ]
        # Operations in the same `gap_s` time bucket share a session. Pre-aggregating them leaves
        # only a few rows per day to sort for a hot key. Other cards would barely benefit.
        sequencer = build_card_sequencer(new_df)
        bucket = floor(epoch_seconds("session_start") / self.gap_s).alias("stretch")
        pre_aggregated = (
            events.where(sequencer.may_be_hot())
            .groupBy("card_num", bucket)
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *totals,
            )
        )
        intervals = events.where(~sequencer.may_be_hot()).unionByName(
            pre_aggregated.drop("stretch")
        )
        lookback = horizon.moved_back(self.gap_s)
        stored_sessions = lookback.results(self.table, "session_end").drop("end_day")
        sessions = merge_intervals(
            intervals.unionByName(stored_sessions),
            Sequencer(
                ["card_num"], ["session_start", "session_end"], tasks=sequencer.tasks
            ),
            "session_end",
            self.gap_s,
            *totals,
        )
        sessions = sessions.withColumn("end_day", calendar_date("session_end"))
        lookback.log_difference(self.table, "session_end", sessions, token)

    def result(self) -> DataFrame:
        return super().result().drop("end_day")
