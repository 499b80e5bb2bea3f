"""Excel workbook feeds: terminal snapshots and the passport blacklist."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, to_json, when

from cardsentry.feeds.feed import UNREADABLE, Feed
from cardsentry.functions.times import start_of_day
from cardsentry.operators.joins import lookup
from cardsentry.schemas import BLACKLIST, SRC_TERMINALS, TIME
from cardsentry.sources.landing import Landing
from cardsentry.sources.workbooks import read_sheets

# Excel stores dates as the number of days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


class TerminalsFeed(Feed):
    """Feed for `terminals_DDMMYYYY.xlsx`. A day's files form a full snapshot of active terminals."""

    name = "terminals"
    table = SRC_TERMINALS

    def parse(self, landing: Landing) -> DataFrame:
        columns = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
        cells = col("cells")
        return _read_data_rows(landing, "terminals", len(columns)).select(
            *_quarantine_columns(when(cells[0].isNull(), "missing_id")),
            *(cells[i].alias(name) for i, name in enumerate(columns)),
            start_of_day("file_date").alias("create_dt"),
            lit(None).cast(TIME).alias("update_dt"),
        )

    def unseen(self, valid_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        snapshot_dates_df = valid_df.select("create_dt").distinct()
        return super().unseen(
            valid_df, lookup(existing_df, snapshot_dates_df, "create_dt", "left_semi")
        )


class BlacklistFeed(Feed):
    """`passport_b*.xlsx`. Each file repeats earlier entries, and its date is not needed."""

    name = "blacklist"
    table = BLACKLIST
    needs_file_date = False

    def parse(self, landing: Landing) -> DataFrame:
        cells = col("cells")
        entry_date = _parse_cell_date(cells[0], col("numeric")[0])
        passport = cells[1]
        reason = when(entry_date.isNull(), "bad_date").when(
            passport.isNull(), "missing_passport"
        )
        return _read_data_rows(landing, "blacklist", 2).select(
            *_quarantine_columns(reason),
            entry_date.alias("entry_date"),
            passport.alias("passport_num"),
        )


def _read_data_rows(landing: Landing, sheet_name: str, num_columns: int) -> DataFrame:
    sheet_df = read_sheets(
        landing.contents(), sheet_name, num_columns, keep=["file_path", "file_date"]
    )
    return sheet_df.where("row_no IS DISTINCT FROM 1")


def _quarantine_columns(row_reason: Column) -> list[Column]:
    """Build a sheet row's quarantine columns. Rejected rows keep their cells as a JSON array."""
    reason = when(col("row_no").isNull(), UNREADABLE).otherwise(row_reason)
    return [
        col("file_path"),
        col("row_no").alias("line_no"),
        reason.alias("reason"),
        when(reason.isNotNull(), to_json("cells")).alias("line"),
    ]


def _parse_cell_date(cell: Column, is_numeric: Column) -> Column:
    serial = cell.try_cast("double").try_cast("int")
    is_in_range = serial.between(
        (date.min - EXCEL_EPOCH).days, (date.max - EXCEL_EPOCH).days
    )
    date_from_serial = when(is_in_range, date_add(lit(EXCEL_EPOCH), serial))
    return when(is_numeric, date_from_serial).when(
        cell.rlike(DATE_PATTERN), cell.try_cast("date")
    )
