"""Date and TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsentry.schemas import TIME

HOUR_S = 3600
DAY_S = 86400


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def start_of_day(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at the start of that day."""
    return _to_column(date_col).cast(TIME)


def calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of `timestamp`."""
    return _to_column(timestamp).cast("date")


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Return whether `date_col` is in `dates`. A plain `isin` fails on years before 1000."""
    return _to_column(date_col).isin([expr(f"DATE '{d.isoformat()}'") for d in dates])


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return _to_column(timestamp) + expr(f"INTERVAL '{seconds}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from `start` to `end`. `timestampdiff` would apply DST rules."""
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert `timestamp` to seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_lit(datetime(1970, 1, 1)), timestamp)
