"""Fraud rules, each defined as a row-level predicate.

Each row contains a transaction, its owner's columns (see `owners`) and the card's immediately
preceding transactions as structs `prev1`, `prev2`, etc. A null input never raises an alert.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import col

from cardsentry.functions.banking import REJECT, is_cash_out, is_card_present
from cardsentry.functions.times import start_of_day, seconds_between


class Rule(ABC):
    """Base class for fraud rules. Subclass it and pass an instance to a `RuleEngine`."""

    # The code under which the rule's alerts are reported.
    event_type: ClassVar[str]
    # Columns required besides the transaction's id, time and card and the owner's documents:
    # other transaction columns, `terminal_city`, or the blacklist's `first_entry`.
    reads: ClassVar[tuple[str, ...]] = ()
    # Number of preceding transactions of the same card that the rule needs.
    lookback: ClassVar[int] = 0

    @abstractmethod
    def fires(self) -> Column:
        """Return a predicate that is true if the row raises an alert."""

    def event_time(self) -> Column:
        """Return the event time to report for the alert."""
        return col("transaction_date")


class ExpiredPassport(Rule):
    """Flags operations strictly after 00:00 on the passport's expiry date."""

    event_type = "0"

    def fires(self) -> Column:
        return col("transaction_date") > start_of_day("passport_valid_to")


class BlacklistedPassport(Rule):
    """Flags operations whose owner's passport is blacklisted, even if it was listed afterwards."""

    event_type = "1"
    reads = ("first_entry",)

    def fires(self) -> Column:
        return col("first_entry").isNotNull()


class ExpiredAccount(Rule):
    """Flags operations on or after the account agreement's expiry date."""

    event_type = "2"

    def fires(self) -> Column:
        return col("transaction_date") >= start_of_day("valid_to")


@dataclass(frozen=True)
class ImpossibleTravel(Rule):
    """Flags a card-present operation in another city less than `limit_s` after the previous one.

    The alert's event time is that of the earlier operation.
    """

    limit_s: int = 8600

    event_type = "3"
    reads = ("oper_type", "terminal_city")
    lookback = 1

    def elapsed_s(self) -> Column:
        """Return the number of seconds between the two operations."""
        return seconds_between("prev1.transaction_date", "transaction_date")

    def fires(self) -> Column:
        city_changed = col("prev1.terminal_city") != col("terminal_city")
        return city_changed & is_card_present() & (self.elapsed_s() < self.limit_s)

    def event_time(self) -> Column:
        return col("prev1.transaction_date")


@dataclass(frozen=True)
class AmountProbing(Rule):
    """Flags three rejected attempts of decreasing amounts within `limit_s`, then a smaller withdrawal.

    The withdrawal must be the card's very next operation, but it has no time limit.
    """

    limit_s: int = 1200

    event_type = "4"
    reads = ("amount", "oper_type", "oper_result")
    lookback = 3

    def are_tries(self, first: Column, second: Column, third: Column) -> Column:
        """Check whether three consecutive operations, given as structs, are probing attempts."""
        rejected = [
            attempt["oper_result"] == REJECT for attempt in (first, second, third)
        ]
        is_decreasing = (first["amount"] > second["amount"]) & (
            second["amount"] > third["amount"]
        )
        elapsed_s = seconds_between(
            first["transaction_date"], third["transaction_date"]
        )
        return (
            rejected[2]
            & rejected[1]
            & rejected[0]
            & is_decreasing
            & (elapsed_s <= self.limit_s)
        )

    def cashes_in(self, last_attempt_amount: Column) -> Column:
        """Check whether the operation is a successful withdrawal below `last_attempt_amount`."""
        return is_cash_out() & (col("amount") < last_attempt_amount)

    def fires(self) -> Column:
        first = col("prev3")
        second = col("prev2")
        third = col("prev1")
        return self.are_tries(first, second, third) & self.cashes_in(third["amount"])


DOCUMENT_RULES = (ExpiredPassport(), BlacklistedPassport(), ExpiredAccount())
SEQUENCE_RULES = (ImpossibleTravel(), AmountProbing())
ALL_RULES = (*DOCUMENT_RULES, *SEQUENCE_RULES)
