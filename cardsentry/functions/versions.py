"""Column expressions for SCD2 history tables and their sources.

Each history row is a *version*, valid from `effective_from` to `effective_to`, both inclusive.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr

from cardsentry.functions.times import timestamp_ntz_lit

OPEN_END = datetime(9999, 12, 31)
LIVE = "N"
DELETED = "Y"


def is_open() -> Column:
    """Return whether the version is open-ended, regardless of its soft-delete flag."""
    return col("effective_to") == timestamp_ntz_lit(OPEN_END)


def is_live() -> Column:
    """Return whether the version is not soft-deleted."""
    return col("deleted_flg") == LIVE


def is_current() -> Column:
    """Return whether the version is open-ended and not soft-deleted."""
    return is_open() & is_live()


def covers(timestamp: Column) -> Column:
    """Return whether the version was valid at `timestamp`."""
    return timestamp.between(col("effective_from"), col("effective_to"))


def change_time() -> Column:
    """Return a source row's last-modified time: `update_dt`, falling back to `create_dt`."""
    return coalesce("update_dt", "create_dt")


def is_changed_after(watermark: datetime) -> Column:
    """Return `change_time() > watermark` in a form that supports predicate pushdown."""
    update_dt = col("update_dt")
    cutoff = timestamp_ntz_lit(watermark)
    return (update_dt > cutoff) | (update_dt.isNull() & (col("create_dt") > cutoff))


def explode_column_diffs(
    old_struct: str, new_struct: str, columns: list[str]
) -> Column:
    """Generate a row (column_name, old_value, new_value) per column in which two structs differ."""
    pairs_sql = ", ".join(
        f"named_struct('column_name', '{c}', 'old_value', CAST({old_struct}.{c} AS STRING), "
        f"'new_value', CAST({new_struct}.{c} AS STRING))"
        for c in columns
    )
    return expr(
        f"inline(filter(array({pairs_sql}), p -> NOT p.old_value <=> p.new_value))"
    )
