"""Card activity analysis beyond the fixed rules: velocity, travel conflicts and amount probing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, struct, when

from cardsentry.fraud.operations import (
    CARD_ORDER,
    build_card_sequencer,
    select_operations,
)
from cardsentry.fraud.rules import ImpossibleTravel
from cardsentry.functions.banking import (
    to_money_total,
    has_card,
    is_cash_out,
    is_rejected,
    is_card_present,
    indicator,
)
from cardsentry.functions.times import DAY_S, HOUR_S, epoch_seconds, seconds_between
from cardsentry.operators.sequences import Sequencer

_TRANSACTION_KEY_COLUMNS = ["transaction_id", "card_num", "transaction_date"]


def _cumulative_sum(measure: str, window: WindowSpec, offset_s: int) -> Column:
    """Return the running sum of `measure` up to `offset_s` seconds before each row, inclusive.

    A rolling sum is the difference of two cumulative sums. Spark computes these in a single pass,
    whereas it would recompute a sliding frame for every row.
    """
    frame = window.orderBy("_second").rangeBetween(Window.unboundedPreceding, -offset_s)
    return coalesce(F.sum(measure).over(frame), lit(0))


def with_rolling_sums(
    operations: DataFrame,
    sequencer: Sequencer,
    sum_specs: Mapping[str, tuple[Column, int]],
) -> DataFrame:
    """Add rolling sums and `gap_s`, the seconds since the card's previous operation.

    `sum_specs` maps each output column to a value and a window length in seconds. A window covers
    (t - length, t] in whole seconds, where t is the current row's time. Duplicates count once.
    """
    measures = {f"_{name}": value for name, (value, _) in sum_specs.items()}

    def add_sums(df: DataFrame) -> DataFrame:
        window = sequencer.window()
        sums = {
            name: _cumulative_sum(f"_{name}", window, 0)
            - _cumulative_sum(f"_{name}", window, span_s)
            for name, (_, span_s) in sum_specs.items()
        }
        gap_s = col("_second") - lag("_second").over(window)
        with_epoch = df.withColumn("_second", epoch_seconds(sequencer.order[0]))
        return (
            with_epoch.withColumn("gap_s", gap_s)
            .withColumns(sums)
            .drop("_second", *measures)
        )

    max_span_s = max(span_s for _, span_s in sum_specs.values())
    return sequencer.over_recent_past(
        operations.withColumns(measures),
        max_span_s,
        list(measures),
        add_sums,
        drop_copies=True,
    )


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Return each operation with its card's rolling reject, operation and withdrawal totals."""
    sum_specs = {
        "rejects_20m": (indicator(is_rejected()), 1200),
        "ops_1h": (lit(1), HOUR_S),
        "ops_24h": (lit(1), DAY_S),
        "withdrawn_24h": (when(is_cash_out(), col("amount")), DAY_S),
    }
    sequencer = build_card_sequencer(transactions)
    columns = ["amount", "oper_type", "oper_result"]
    operations = select_operations(
        transactions.where(has_card()), columns, sequencer=sequencer
    )
    velocity = with_rolling_sums(operations, sequencer, sum_specs)
    velocity = velocity.withColumn(
        "withdrawn_24h", to_money_total(col("withdrawn_24h"))
    )
    return velocity.select(*_TRANSACTION_KEY_COLUMNS, "gap_s", *sum_specs)


def find_travel_conflicts(
    transactions: DataFrame, cities: DataFrame, limit_s: int = ImpossibleTravel.limit_s
) -> DataFrame:
    """Find operations made less than `limit_s` after any use of the same card in another city.

    This avoids a self-join: the conflict count is the card's recent operations minus those in the
    same city, and the nearest conflict is the operation before the card's latest city change.
    """
    sequencer = build_card_sequencer(transactions)

    def rolling_count(window: WindowSpec) -> Column:
        running_count = F.sum("_operations").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_count - _cumulative_sum("_operations", window, limit_s)

    def add_conflict_metrics(df: DataFrame) -> DataFrame:
        by_card = sequencer.window()
        by_card_city = sequencer.window("terminal_city")
        city_changed = lag("terminal_city").over(by_card) != col("terminal_city")
        last_other_city_s = F.max("_left_at").over(
            by_card.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumn("_second", epoch_seconds("transaction_date"))
            .withColumn("_left_at", when(city_changed, lag("_second").over(by_card)))
            .withColumn("nearest_gap_s", col("_second") - last_other_city_s)
            .withColumn(
                "conflicts", rolling_count(by_card) - rolling_count(by_card_city)
            )
        )

    with_city = select_operations(
        transactions.where(has_card()), ["oper_type"], cities, sequencer
    )
    with_city = with_city.where("terminal_city IS NOT NULL").withColumn(
        "_operations", lit(1)
    )
    with_metrics = sequencer.over_recent_past(
        with_city,
        limit_s,
        ["_operations"],
        add_conflict_metrics,
        by=["terminal_city"],
        drop_copies=True,
    )
    conflicts = with_metrics.where(is_card_present() & (col("conflicts") > 0))
    return conflicts.select(
        *_TRANSACTION_KEY_COLUMNS, "terminal_city", "conflicts", "nearest_gap_s"
    )


def find_probing_runs(transactions: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find each card's maximal runs of consecutive rejects with strictly decreasing amounts.

    `cashed_amount` is the amount of the next operation, if it is a smaller successful withdrawal.
    """
    sequencer = build_card_sequencer(transactions)
    amount = col("amount")
    outcomes = {
        "tried": when(is_rejected(), amount),
        "cashed": when(is_cash_out(), amount),
    }
    with_card = transactions.where(has_card()).withColumns(outcomes)
    operations = select_operations(with_card, list(outcomes), sequencer=sequencer)
    candidates = sequencer.with_previous(operations, ["tried"], drop_copies=True).where(
        "tried IS NOT NULL OR cashed < prev1.tried"
    )

    continues_run = coalesce("tried", "cashed") < col("prev1.tried")
    with_run_starts = candidates.withColumn(
        "opens", when(continues_run, None).otherwise(struct(*CARD_ORDER))
    )
    with_run_keys = sequencer.with_earlier_max(with_run_starts, "opened", col("opens"))
    runs = with_run_keys.groupBy(
        "card_num", coalesce("opens", "opened").alias("start")
    ).agg(
        count("tried").alias("tries"),
        expr("max(transaction_date) FILTER (WHERE tried IS NOT NULL) AS ended_at"),
        F.max("tried").alias("first_amount"),
        F.min("tried").alias("last_amount"),
        F.max("cashed").alias("cashed_amount"),
    )
    return runs.where(col("tries") >= min_attempts).select(
        col("start.transaction_id").alias("first_transaction_id"),
        "card_num",
        col("start.transaction_date").alias("started_at"),
        "tries",
        seconds_between("start.transaction_date", "ended_at").alias("span_s"),
        "first_amount",
        "last_amount",
        "cashed_amount",
    )
