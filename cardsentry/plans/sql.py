"""Reference SQL (DuckDB) for the bootstrap report, used to cross-check results in tests.

The other pipelines read Excel workbooks, which SQL can't open.
"""

from cardsentry.fraud.sql import REPORT_COLUMNS, alerts
from cardsentry.history.sql import DIMENSIONS, merge_history_sql

_INITIAL_WATERMARK = "TIMESTAMP '1800-01-01'"


def _build_initial_history_cte(name: str) -> str:
    history_sql = merge_history_sql(
        name, history=f"(FROM {name}_hist WHERE false)", since=_INITIAL_WATERMARK
    )
    return f"{name}_first AS ({history_sql})"


FIRST_RUN_BOOTSTRAP = f"""
WITH {", ".join(map(_build_initial_history_cte, DIMENSIONS))}
SELECT {REPORT_COLUMNS} FROM ({alerts(histories="first")}) WHERE event_dt > {_INITIAL_WATERMARK}"""
