"""Reference pipeline runs, executed as sequential SQL statements in DuckDB."""

from cardsentry.feeds import FEEDS
from cardsentry.fraud.sql import FRAUD_ALERTS, REPORT_COLUMNS
from cardsentry.history.sql import (
    DIMENSIONS,
    advanced_watermark_sql,
    mark,
    merge_history_sql,
)
from tests.support.plain_feeds import get_new_rows


def run_nightly_load(connection, files, run_time):
    """Run one nightly load over the feed `files`. The first run starts with an empty report."""
    for feed in FEEDS:
        table = connection.table(feed.table.name)
        for row in get_new_rows(files, feed.name, table.fetchall()):
            table.insert(row)

    for dimension in DIMENSIONS:
        merge_sql = merge_history_sql(dimension, run_time=f"TIMESTAMP '{run_time}'")
        connection.sql(f"CREATE OR REPLACE TABLE {dimension}_hist AS {merge_sql}")
        _upsert_watermark(
            connection, dimension, advanced_watermark_sql(dimension, f"src_{dimension}")
        )

    connection.sql(f"CREATE OR REPLACE TABLE fraud_alerts AS {FRAUD_ALERTS}")
    report_sql = f"SELECT DATE '{run_time.date()}' AS run_date, {REPORT_COLUMNS} FROM fraud_alerts"
    if "run_date" not in connection.table("rep_fraud").columns:
        connection.sql(f"CREATE OR REPLACE TABLE rep_fraud AS {report_sql} WHERE false")
    connection.sql(
        f"INSERT INTO rep_fraud {report_sql} WHERE event_dt > {mark('rep_fraud')}"
    )
    _upsert_watermark(
        connection,
        "rep_fraud",
        advanced_watermark_sql("rep_fraud", "fraud_alerts", "event_dt"),
    )


def merge_terminal_snapshots(connection):
    """Merge snapshots newer than the watermark, oldest first, and return the terminal history."""
    pending_sql = f"SELECT DISTINCT create_dt FROM src_terminals WHERE create_dt > {mark('terminals')}"
    for (snapshot_ts,) in sorted(connection.sql(pending_sql).fetchall()):
        merge_sql = merge_history_sql(
            "terminals",
            source=f"(FROM src_terminals WHERE create_dt = '{snapshot_ts}')",
            since="TIMESTAMP '-infinity'",
            run_time=f"TIMESTAMP '{snapshot_ts}'",
        )
        connection.sql(f"CREATE OR REPLACE TABLE terminals_hist AS {merge_sql}")
    return connection.table("terminals_hist")


def _upsert_watermark(connection, table_name, watermark_expr):
    schema = "MART" if table_name in ("terminals", "rep_fraud") else "BANK"
    table = table_name.upper()
    connection.sql(f"""CREATE OR REPLACE TABLE load_marks AS
        SELECT * FROM load_marks WHERE (schema_name, table_name) <> ('{schema}', '{table}')
        UNION ALL SELECT '{schema}', '{table}', {watermark_expr}""")
