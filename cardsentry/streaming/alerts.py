"""Streaming fraud rules. Once a stream is fully processed, its alerts match the batch rule's."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, stack, struct

from cardsentry.fraud.operations import CARD_ORDER, build_card_sequencer
from cardsentry.fraud.owners import get_card_owners, get_first_blacklist_entries
from cardsentry.fraud.rules import (
    DOCUMENT_RULES,
    AmountProbing,
    BlacklistedPassport,
    ImpossibleTravel,
)
from cardsentry.fraud.screening import RuleEngine, generate_alerts
from cardsentry.functions.times import calendar_date, timestamp_ntz_lit
from cardsentry.functions.versions import OPEN_END
from cardsentry.operators.joins import lookup
from cardsentry.schemas import (
    ALERTS,
    BLACKLIST,
    TRANSACTION_COLUMNS,
    TIME,
    TRANSACTIONS,
    Table,
)
from cardsentry.session import materialize
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.job import StreamJob
from cardsentry.streaming.keyed import (
    Horizon,
    KeyedJob,
    change_log_table,
    filter_new_transactions,
)


def _alert_table(name: str) -> Table:
    return Table(name, ALERTS.types, ALERTS.day_column)


class DocumentAlerts(StreamJob):
    """Emits passport, blacklist and account alerts as transactions arrive.

    These rules evaluate each transaction independently, so the stored alerts are the only state.
    They are used to deduplicate alerts for redelivered transactions.
    """

    name = "document_alerts"
    table = _alert_table(name)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.screening = RuleEngine(warehouse, DOCUMENT_RULES, repeated=True)

    @property
    def appended_tables(self) -> list[Table]:
        return [self.table]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("card_num", *CARD_ORDER)

    def process(self, batch: DataFrame, token: str) -> None:
        alerts = filter_new_transactions(
            self.warehouse, self.table, self.screening.alerts(batch)
        )
        self.warehouse.append(self.table, alerts, token)

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)


class TravelAlerts(KeyedJob):
    """Emits travel alerts as transactions arrive, and retracts those invalidated by late data."""

    name = "travel_alerts"
    table = _alert_table(name).extended(card_num="string")
    key = "card_num"
    columns = ("oper_type", "terminal")

    def __init__(
        self, warehouse: Warehouse, rule: ImpossibleTravel = ImpossibleTravel()
    ):
        super().__init__(warehouse)
        self.rule = rule
        self.screening = RuleEngine(warehouse, [rule], repeated=True)

    def revise(self, new_df: DataFrame, horizon: Horizon, token: str) -> None:
        lookback = horizon.moved_back(self.rule.limit_s)
        operations = lookback.read(self.seen, "transaction_date")
        sequencer = build_card_sequencer(lookback.recent_days(self.seen))
        alerts = self.screening.alerts(
            operations, keep=["card_num"], sequencer=sequencer
        )
        lookback.revise(self.table, "event_dt", alerts, token)

    def result(self) -> DataFrame:
        return super().result().drop("card_num")


class ProbingAlerts(KeyedJob):
    """Emits probing alerts as transactions arrive, and retracts those invalidated by late data.

    The withdrawal may occur any time after the probing attempts. To avoid scanning the full history
    in each batch, every run of three attempts is stored with the operation that follows it, keyed
    by that operation's timestamp, or by `OPEN_END` while there is none.
    """

    name = "probing_alerts"
    table = _alert_table(name).extended(card_num="string")
    key = "card_num"
    columns = AmountProbing.reads

    def __init__(self, warehouse: Warehouse, rule: AmountProbing = AmountProbing()):
        super().__init__(warehouse)
        self.rule = rule
        self.screening = RuleEngine(warehouse, [rule], repeated=True)
        self.fields = [*CARD_ORDER, *self.columns]
        operation_ddl = f"struct<{', '.join(f'{name}: {TRANSACTION_COLUMNS[name]}' for name in self.fields)}>"
        self.tries = Table(
            "probing_tries",
            {"card_num": "string", "followed_at": TIME, "followed_on": "date"}
            | dict.fromkeys(["prev3", "prev2", "prev1", "follower"], operation_ddl),
            day_column="followed_on",
        )

    @property
    def appended_tables(self) -> list[Table]:
        return [*super().appended_tables, change_log_table(self.tries)]

    def revise(self, new_df: DataFrame, horizon: Horizon, token: str) -> None:
        lookback = horizon.moved_back(self.rule.limit_s)
        recent_operations = lookback.read(self.seen, "transaction_date")
        stored_attempts = horizon.results(self.tries, "followed_at")
        operations = recent_operations.select("card_num", *self.fields).union(
            stored_attempts.select("card_num", inline(array("prev3", "prev2", "prev1")))
        )
        lagged_df = build_card_sequencer(lookback.recent_days(self.seen)).with_previous(
            operations, self.fields, self.rule.lookback, drop_copies=True
        )
        horizon.revise(self.tries, "followed_at", self._tries_in(lagged_df), token)

        attempts = horizon.results(self.tries, "followed_at")
        next_operations = attempts.select(
            "card_num", "prev3", "prev2", "prev1", "follower.*"
        )
        enriched_df = lookup(next_operations, self.screening.owners, "card_num")
        alerts = generate_alerts(enriched_df, [self.rule], keep=["card_num"])
        horizon.revise(self.table, "event_dt", alerts, token)

    def result(self) -> DataFrame:
        return super().result().drop("card_num")

    def _tries_in(self, lagged_df: DataFrame) -> DataFrame:
        """Find three-attempt runs, testing each row as both next operation and last attempt."""
        current = struct(*self.fields)
        candidates = stack(
            lit(2), "prev3", "prev2", "prev1", current, "prev2", "prev1", current
        )
        followed_at = coalesce("follower.transaction_date", timestamp_ntz_lit(OPEN_END))
        return (
            lagged_df.where("prev2.amount > prev1.amount")
            .select("card_num", candidates.alias("prev3", "prev2", "prev1", "follower"))
            .where(self.rule.are_tries(col("prev3"), col("prev2"), col("prev1")))
            .groupBy("card_num", "prev3", "prev2", "prev1")
            .agg(F.max("follower").alias("follower"))
            .withColumns(
                {"followed_at": followed_at, "followed_on": calendar_date(followed_at)}
            )
        )


class BlacklistRescreen(StreamJob):
    """Rescreens stored transactions for each newly blacklisted passport.

    Entries are stored separately from alerts, so a late-arriving older entry rewrites no alerts.
    """

    name = "blacklist_alerts"
    table = _alert_table(name)
    entries = Table("blacklist_entries", BLACKLIST.types)

    @property
    def appended_tables(self) -> list[Table]:
        return [self.table, self.entries]

    @cached_property
    def owners(self) -> DataFrame:
        """The card owner lookup table, materialized once for all batches of this run."""
        return materialize(get_card_owners(self.warehouse))

    def process(self, batch: DataFrame, token: str) -> None:
        existing = get_first_blacklist_entries(self.warehouse.read(self.entries))
        new_entries = get_first_blacklist_entries(batch).join(
            existing, "passport", "left_anti"
        )
        if not new_entries.isEmpty():
            blacklisted_owners = materialize(
                lookup(self.owners, new_entries, "passport")
            )
            enriched_df = lookup(
                self.warehouse.read(TRANSACTIONS), blacklisted_owners, "card_num"
            )
            alerts = generate_alerts(enriched_df, [BlacklistedPassport()]).distinct()
            self.warehouse.append(self.table, alerts, token)
        self.warehouse.append(self.entries, batch, token)

    def result(self) -> DataFrame:
        first_entries = get_first_blacklist_entries(self.warehouse.read(self.entries))
        alerts = lookup(self.warehouse.read(self.table), first_entries, "passport")
        return alerts.select(*ALERTS.columns, "first_entry")
