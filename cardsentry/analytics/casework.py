"""Alert aggregations for investigators: by day, by client and by case."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    desc,
    grouping_id,
    lit,
    when,
)

from cardsentry.fraud.rules import ALL_RULES
from cardsentry.functions.banking import to_money_total, is_successful
from cardsentry.functions.times import DAY_S, calendar_date
from cardsentry.operators.intervals import merge_intervals
from cardsentry.operators.joins import lookup
from cardsentry.operators.sequences import Sequencer
from cardsentry.session import materialize

EVENT_TYPES = [rule.event_type for rule in ALL_RULES]


def summarize_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Return exact alert, transaction and passport counts by day and rule, with all subtotals."""
    level = lit(["day_rule", "day", "rule", "total"])[grouping_id().cast("int")]
    cube = alerts.cube("report_dt", "event_type").agg(
        level.alias("level"),
        F.count("*").alias("alerts"),
        count_distinct("transaction_id").alias("transactions"),
        count_distinct("passport").alias("passports"),
    )
    # A cube over empty input has no grand total row, so always add a default one.
    default_total = alerts.sparkSession.sql("SELECT 'total' AS level")
    count_columns = ["alerts", "transactions", "passports"]
    return (
        cube.unionByName(default_total, allowMissingColumns=True)
        .groupBy("level", "report_dt", "event_type")
        .agg(
            *(coalesce(F.max(column), lit(0)).alias(column) for column in count_columns)
        )
    )


def build_client_alert_profiles(alerts: DataFrame) -> DataFrame:
    """Count each passport's alerts per rule, and rank passports by rules hit, then total alerts."""
    counts = {
        f"alerts_{code}": count_if(col("event_type") == code) for code in EVENT_TYPES
    }
    by_passport = alerts.where("passport IS NOT NULL").groupBy("passport")
    profiles = by_passport.agg(
        *(count.alias(name) for name, count in counts.items()),
        sum((count > 0).cast("int") for count in counts.values()).alias("rules_hit"),
        count_distinct("report_dt").alias("alert_days"),
        F.min("event_dt").alias("first_event_dt"),
        F.max("event_dt").alias("last_event_dt"),
        F.count("*").alias("alerts"),
    )
    profiles = materialize(profiles)

    # Rank the distinct scores to avoid sorting all passports in a single task. Scores have low
    # cardinality: n alerts yield fewer than sqrt(2n) distinct totals.
    score_columns = ["rules_hit", "alerts"]
    higher_scores = Window.orderBy(*map(desc, score_columns)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    priority = coalesce(F.sum("count").over(higher_scores), lit(0)) + 1
    priorities = (
        profiles.groupBy(*score_columns)
        .count()
        .select(*score_columns, priority.alias("priority"))
    )
    return lookup(profiles, priorities, score_columns).select(
        *profiles.drop("alerts").columns, "priority"
    )


def sessionize_alerts(alerts: DataFrame) -> DataFrame:
    """Group each passport's alerts into cases, starting a new case after a gap of more than a day.

    `alerts` must include the transaction's `amount` and `oper_result`. Alerts for the same
    transaction or day always share a case, so they are pre-aggregated. This leaves at most one row
    per passport and day to sort, even for heavily skewed passports.
    """
    rule_to_bit = create_map(
        *(lit(v) for i, code in enumerate(EVENT_TYPES) for v in (code, 2**i))
    )
    transactions = (
        alerts.where("passport IS NOT NULL")
        .groupBy("passport", "transaction_id")
        .agg(
            F.min("event_dt").alias("case_start"),
            F.max("event_dt").alias("case_end"),
            F.count("*").alias("alerts"),
            lit(1).alias("transactions"),
            bit_or(rule_to_bit[col("event_type")]).alias("rule_bits"),
            F.max(when(is_successful(), col("amount"))).alias("at_risk"),
        )
    )
    aggregations = [
        *(
            F.sum(column).alias(column)
            for column in ("alerts", "transactions", "at_risk")
        ),
        bit_or("rule_bits").alias("rule_bits"),
    ]
    daily_totals = transactions.groupBy(
        "passport", calendar_date("case_start").alias("day")
    ).agg(
        F.min("case_start").alias("case_start"),
        F.max("case_end").alias("case_end"),
        *aggregations,
    )
    sequencer = Sequencer(["passport"], ["case_start"])
    bitmask = col("rule_bits")
    rules_hit = F.filter(
        lit(EVENT_TYPES), lambda code: bitmask.bitwiseAND(rule_to_bit[code]) > 0
    )
    return merge_intervals(
        daily_totals, sequencer, "case_end", DAY_S, *aggregations
    ).select(
        "passport",
        "case_start",
        "case_end",
        "alerts",
        "transactions",
        array_join(rules_hit, ",").alias("event_types"),
        to_money_total(col("at_risk")).alias("amount_at_risk"),
    )
