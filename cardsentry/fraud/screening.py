"""Apply any set of rules to the transactions in a single pass."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cardsentry.fraud.operations import (
    UNSAMPLED_SEQUENCER,
    build_card_sequencer,
    select_operations,
    with_previous_operations,
)
from cardsentry.fraud.owners import (
    PERSON_COLUMNS,
    Versions,
    get_card_owners,
    get_terminal_cities,
    with_blacklist_entry,
)
from cardsentry.fraud.rules import ALL_RULES, Rule
from cardsentry.functions.banking import has_card
from cardsentry.functions.times import calendar_date
from cardsentry.functions.versions import covers
from cardsentry.operators.joins import lookup
from cardsentry.operators.sequences import Sequencer
from cardsentry.schemas import ALERTS, TRANSACTIONS
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource


def any_fires(rules: Sequence[Rule]) -> Column:
    """Whether at least one of `rules` raises an alert on the row."""
    return reduce(operator.or_, (rule.fires() for rule in rules))


def generate_alerts(
    owned: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Turn rows of transaction and owner into an alert per rule that fires, with columns `keep`."""
    fired = [rule.fires() for rule in rules]
    verdicts = (
        struct(
            fires.alias("fired"),
            lit(rule.event_type).alias("event_type"),
            rule.event_time().alias("event_dt"),
        )
        for rule, fires in zip(rules, fired)
    )
    return (
        owned.where(reduce(operator.or_, fired))
        .select("transaction_id", *PERSON_COLUMNS, *keep, inline(array(*verdicts)))
        .where("fired")
        .withColumn("report_dt", calendar_date("event_dt"))
        .select(*ALERTS.columns, *keep)
    )


@dataclass(frozen=True)
class RuleEngine:
    """Some rules together with the dimensions that they need from `tables`.

    Set `repeated` if it will screen several sets of transactions, which then share the owners.
    """

    tables: TableSource
    rules: Sequence[Rule] = ALL_RULES
    versions: Versions = Versions.ANY
    repeated: bool = False

    @cached_property
    def owners(self) -> DataFrame:
        """The people behind each card; the blacklist is read only if a rule needs it."""
        owners = get_card_owners(self.tables, self.versions)
        if "first_entry" in self._reads:
            owners = with_blacklist_entry(owners, self.tables)
        # Once stored, their size is known, and few enough can be joined without any shuffle.
        return materialize(owners) if self.repeated or not self._depth else owners

    @cached_property
    def cities(self) -> DataFrame | None:
        """The terminals' cities, if a rule needs them."""
        needed = "terminal_city" in self._reads
        return get_terminal_cities(self.tables, self.versions) if needed else None

    def alerts(
        self,
        transactions: DataFrame | None = None,
        keep: Sequence[str] = (),
        sequencer: Sequencer | None = None,
    ) -> DataFrame:
        """One alert per rule, distinct transaction and owner, with transaction columns `keep`.

        Screens the stored fact unless `transactions` are given; if those are costly to sample,
        also give a `card_sequencer`. Rules that look back share one shuffle by card, which also
        drops the copies and serves the join to the owners. Without such rules only the alerts are
        made distinct, since they are far fewer.
        """
        if transactions is None:
            transactions = self.tables.read(TRANSACTIONS)
        columns = [
            *(column for column in self._reads if column != "first_entry"),
            *keep,
        ]
        if self._depth:
            sequencer = sequencer or build_card_sequencer(transactions)
            with_card = transactions.where(has_card())
            rows = with_previous_operations(
                with_card, columns, self.cities, sequencer, self._depth
            )
            owned = sequencer.join(rows, self.owners)
        else:
            # Copies fall away with the alerts', so no scan is spent on looking for piles of them.
            rows = select_operations(
                transactions, columns, self.cities, UNSAMPLED_SEQUENCER
            )
            owned = lookup(rows, self.owners, "card_num")
        if self.versions.period:
            owned = owned.where(covers(col("transaction_date")))

        alerts = generate_alerts(owned, self.rules, keep)
        return alerts if self._depth and not self.versions.period else alerts.distinct()

    @property
    def _depth(self) -> int:
        return max(rule.lookback for rule in self.rules)

    @property
    def _reads(self) -> list[str]:
        return list(
            dict.fromkeys(column for rule in self.rules for column in rule.reads)
        )
