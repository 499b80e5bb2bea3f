"""Column expressions for transactions and cardholders. Strings are compared exactly, untrimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from cardsentry.schemas import MONEY_TOTAL

# Values of `oper_type` and `oper_result` in the source feeds.
PAYMENT = "PAYMENT"
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"
SUCCESS = "SUCCESS"
REJECT = "REJECT"


def has_card() -> Column:
    """Return whether the transaction has a non-null card number, even if the card is unknown."""
    return col("card_num").isNotNull()


def is_rejected() -> Column:
    """Return whether the transaction was rejected."""
    return col("oper_result") == REJECT


def is_successful() -> Column:
    """Return whether the transaction succeeded."""
    return col("oper_result") == SUCCESS


def is_cash_out() -> Column:
    """Return whether the transaction is a successful withdrawal."""
    return (col("oper_type") == WITHDRAW) & is_successful()


def is_card_present() -> Column:
    """Return whether the transaction is card-present. Excludes payments, which can be remote."""
    return col("oper_type") != PAYMENT


def indicator(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def to_money_total(amount: Column) -> Column:
    """Cast `amount` to the wider type used for totals, replacing null (an empty sum) with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def full_name() -> Column:
    """Join last name, first name and patronymic with spaces, treating nulls as empty strings."""
    name_cols = ("last_name", "first_name", "patronymic")
    return concat_ws(" ", *(coalesce(c, lit("")) for c in name_cols))
