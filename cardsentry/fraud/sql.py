"""Reference SQL (DuckDB) for the fraud screening jobs, used to cross-check them in tests.

These queries favour simplicity over scalability. Each builder takes the names of its input tables.
"""

from cardsentry.history.sql import CURRENT, OPEN_END, desc_nulls_last_sql, mark
from cardsentry.schemas import (
    ACCOUNTS_HIST,
    CARDS_HIST,
    CLIENTS_HIST,
    TERMINALS_HIST,
    Table,
)

REPORT_COLUMNS = "event_dt, passport, fio, phone, event_type, report_dt"
CARD_WINDOW = "w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)"
TERMINAL_CITIES = f"""(
    SELECT terminal_id AS terminal, terminal_city AS city FROM terminals_hist
    QUALIFY row_number() OVER (PARTITION BY terminal_id
        ORDER BY {desc_nulls_last_sql(["effective_from", "terminal_city"])}) = 1)"""

# Impossible-travel and amount-probing flags over window `w`, with their durations in seconds.
# Time thresholds are not applied here.
PATTERN_COLUMNS = """
    lag(transaction_date) OVER w AS earlier_dt,
    lag(city) OVER w AS earlier_city,
    city <> lag(city) OVER w AND oper_type <> 'PAYMENT' AS moved,
    date_diff('second', lag(transaction_date) OVER w, transaction_date) AS gap_s,
    oper_type = 'WITHDRAW' AND oper_result = 'SUCCESS'
        AND lag(oper_result, 1) OVER w = 'REJECT' AND amount < lag(amount, 1) OVER w
        AND lag(oper_result, 2) OVER w = 'REJECT' AND lag(amount, 1) OVER w < lag(amount, 2) OVER w
        AND lag(oper_result, 3) OVER w = 'REJECT' AND lag(amount, 2) OVER w < lag(amount, 3) OVER w
        AS probed,
    date_diff('second', lag(transaction_date, 3) OVER w, lag(transaction_date) OVER w) AS tries_s"""

_FULL_NAME = "concat(last_name, ' ', first_name, ' ', patronymic)"


def _alert_columns_sql(event_type: str, time_col: str = "transaction_date") -> str:
    return f"""transaction_id, {time_col} AS event_dt, passport_num AS passport, fio, phone,
        '{event_type}' AS event_type, {time_col}::DATE AS report_dt"""


def alerts(
    transactions_table: str = "fact_transactions",
    histories: str = "hist",
    sees: str | None = None,
) -> str:
    """Build the query for all five fraud rules, using `histories` as the dimension table suffix.

    `sees` is a predicate template that filters versions, with `{0}` as the table alias. By default,
    only clients are restricted to open versions.
    """

    def version_filter(alias: str) -> str:
        return (
            sees or (f"p.effective_to = {OPEN_END}" if alias == "p" else "true")
        ).format(alias)

    return f"""
    WITH located AS (
        SELECT t.*, terminal_city AS city FROM {transactions_table} t
        LEFT JOIN terminals_{histories} m ON terminal = terminal_id AND {version_filter("m")}
        QUALIFY row_number() OVER (PARTITION BY transaction_id
            ORDER BY {desc_nulls_last_sql(["effective_from", "terminal_city"])}) = 1),
    owned AS MATERIALIZED (
        SELECT t.*, valid_to, passport_num, passport_valid_to, phone, {_FULL_NAME} AS fio
        FROM (SELECT *, {PATTERN_COLUMNS} FROM located WINDOW {CARD_WINDOW}) t
        JOIN cards_{histories} c ON c.card_num = t.card_num AND {version_filter("c")}
        JOIN accounts_{histories} a ON a.account = c.account AND {version_filter("a")}
        JOIN clients_{histories} p ON client_id = client AND {version_filter("p")})
    SELECT {_alert_columns_sql("0")} FROM owned WHERE epoch(transaction_date - passport_valid_to) > 0
    UNION SELECT {_alert_columns_sql("1")} FROM owned SEMI JOIN fact_blacklist USING (passport_num)
    UNION SELECT {_alert_columns_sql("2")} FROM owned WHERE epoch(transaction_date - valid_to) >= 0
    UNION SELECT {_alert_columns_sql("3", "earlier_dt")} FROM owned WHERE moved AND gap_s < 8600
    UNION SELECT {_alert_columns_sql("4")} FROM owned WHERE probed AND tries_s <= 1200"""


def alerts_for_files_sql(condition: str) -> str:
    """Build the alerts query for transactions whose `file_date` satisfies `condition`."""
    return alerts(f"(FROM fact_transactions WHERE file_date {condition})")


def _renewed(dim_name: str, key: str, tracked_col: str, expiry_col: str) -> str:
    return f"""{dim_name}_renewed AS (
        SELECT h.* REPLACE (CASE WHEN s.create_dt IS NULL OR s.{expiry_col} <= h.{expiry_col}
            THEN h.{expiry_col} ELSE s.{expiry_col} END AS {expiry_col})
        FROM {dim_name}_hist h LEFT JOIN src_{dim_name} s
        ON s.{key} = h.{key} AND s.{tracked_col} IS NOT DISTINCT FROM h.{tracked_col})"""


def _current(history_table: Table, key: str) -> str:
    return f"""(SELECT * FROM {history_table.name} WHERE {CURRENT} QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY {desc_nulls_last_sql(["effective_from", *history_table.columns])}) = 1)"""


FRAUD_ALERTS = alerts()
FRAUD_ALERTS_CURRENT = alerts(
    sees=f"{{0}}.deleted_flg = 'N' AND {{0}}.effective_to = {OPEN_END}"
)
FRAUD_ALERTS_AS_OF = alerts(
    sees="{0}.deleted_flg = 'N' AND "
    "transaction_date BETWEEN {0}.effective_from AND {0}.effective_to"
)

RULE_EXPIRED_PASSPORT = f"SELECT * FROM ({FRAUD_ALERTS}) WHERE event_type = '0'"
RULE_BLACKLISTED_PASSPORT = f"SELECT * FROM ({FRAUD_ALERTS}) WHERE event_type = '1'"
RULE_EXPIRED_ACCOUNT = f"SELECT * FROM ({FRAUD_ALERTS}) WHERE event_type = '2'"
RULE_IMPOSSIBLE_TRAVEL = f"SELECT * FROM ({FRAUD_ALERTS}) WHERE event_type = '3'"
RULE_AMOUNT_PROBING = f"SELECT * FROM ({FRAUD_ALERTS}) WHERE event_type = '4'"

FRAUD_REPORT_PUBLISH = f"""
SELECT {REPORT_COLUMNS} FROM ({FRAUD_ALERTS}) WHERE event_dt > {mark("rep_fraud")}"""

FRAUD_REPORT_EXPORT = (
    f"SELECT {REPORT_COLUMNS} FROM rep_fraud UNION ALL {FRAUD_REPORT_PUBLISH}"
)

REPORT_RECONCILIATION = f"""
WITH stored AS (SELECT {REPORT_COLUMNS} FROM rep_fraud),
fresh AS (SELECT {REPORT_COLUMNS} FROM ({FRAUD_ALERTS})),
sorted AS (
    SELECT *, 'matched' AS kind FROM (FROM stored INTERSECT ALL FROM fresh)
    UNION ALL SELECT *, 'surplus' FROM (FROM stored EXCEPT ALL FROM fresh)
    UNION ALL SELECT *, if(event_dt <= {mark("rep_fraud")}, 'missing', 'pending')
    FROM (FROM fresh EXCEPT ALL FROM stored))
SELECT report_dt, event_type,
    count(*) FILTER (kind IN ('matched', 'surplus')) AS stored_rows,
    count(*) FILTER (kind <> 'surplus') AS alert_rows,
    count(*) FILTER (kind = 'matched') AS matched_rows,
    count(*) FILTER (kind = 'surplus') AS surplus_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'pending') AS pending_rows,
    report_dt IN (FROM sorted SELECT report_dt WHERE kind IN ('missing', 'surplus'))
        AS needs_backfill
FROM sorted GROUP BY report_dt, event_type"""

REPORT_EVIDENCE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS place
    FROM (SELECT DISTINCT * EXCLUDE (file_date, confirmed_fraud) FROM fact_transactions)
    WINDOW {CARD_WINDOW}),
anchors AS (
    SELECT DISTINCT passport_num, card_num, transaction_date, transaction_id, place
    FROM clients_hist JOIN accounts_hist ON client = client_id JOIN cards_hist USING (account)
    JOIN numbered USING (card_num))
SELECT e.*, a.transaction_id AS anchor_id, (t.place - a.place)::INT AS step, t.* EXCLUDE place
FROM (SELECT DISTINCT event_dt, passport, event_type FROM rep_fraud) e
LEFT JOIN anchors a ON passport_num = passport AND a.transaction_date = event_dt
LEFT JOIN numbered t ON t.card_num = a.card_num
    AND t.place - a.place BETWEEN if(event_type = '4', -3, 0) AND if(event_type = '3', 1, 0)"""

INCREMENTAL_ALERTS = f"""
WITH earlier AS ({alerts_for_files_sql("< (SELECT max(file_date) FROM fact_transactions)")}),
later AS ({FRAUD_ALERTS})
SELECT 'added' AS change_type, * FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT 'withdrawn', * FROM (FROM earlier EXCEPT FROM later)"""

ALERTS_MISSED_BY_MARK = f"""
SELECT * FROM ({FRAUD_ALERTS}) WHERE event_dt <= {mark("rep_fraud")}
EXCEPT SELECT * FROM ({alerts_for_files_sql("<= " + mark("rep_fraud"))})"""

STALE_EXPIRY_ALERTS = f"""
WITH cards_renewed AS (FROM cards_hist), terminals_renewed AS (FROM terminals_hist),
{_renewed("accounts", "account", "client", "valid_to")},
{_renewed("clients", "client_id", "passport_num", "passport_valid_to")}
SELECT * FROM ({FRAUD_ALERTS}) EXCEPT SELECT * FROM ({alerts(histories="renewed")})"""

FRAUD_ALERTS_WITH_REPEATS = f"""
WITH owned AS (
    SELECT t.*, valid_to, passport_num, passport_valid_to, phone, {_FULL_NAME} AS fio
    FROM fact_transactions t JOIN cards_hist USING (card_num) JOIN accounts_hist USING (account)
    JOIN clients_hist p ON client_id = client AND p.effective_to = {OPEN_END}),
sequenced AS (
    SELECT *, {PATTERN_COLUMNS}
    FROM (SELECT o.*, terminal_city AS city FROM owned o
          LEFT JOIN terminals_hist ON terminal = terminal_id)
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id,
        city NULLS LAST, passport_num NULLS LAST, fio, phone NULLS LAST))
SELECT {REPORT_COLUMNS}, count(*) AS copies FROM (
    SELECT {_alert_columns_sql("0")} FROM owned WHERE transaction_date > passport_valid_to
    UNION ALL SELECT {_alert_columns_sql("1")} FROM owned JOIN fact_blacklist USING (passport_num)
    UNION ALL SELECT {_alert_columns_sql("2")} FROM owned WHERE transaction_date >= valid_to
    UNION ALL SELECT {_alert_columns_sql("3", "earlier_dt")} FROM sequenced WHERE moved AND gap_s < 8600
    UNION ALL SELECT {_alert_columns_sql("4")} FROM sequenced WHERE probed AND tries_s <= 1200)
GROUP BY ALL"""

ENRICHED_TRANSACTIONS = f"""
SELECT transaction_id, transaction_date, amount, card_num, account, valid_to AS account_valid_to,
    client_id, passport_num AS passport, phone,
    CASE WHEN client_id IS NOT NULL THEN {_FULL_NAME} END AS fio, terminal_type, terminal_city,
    coalesce(passport_num IN (SELECT passport_num FROM fact_blacklist), false) AS blacklisted
FROM (SELECT DISTINCT * FROM fact_transactions)
LEFT JOIN {_current(CARDS_HIST, "card_num")} USING (card_num)
LEFT JOIN {_current(ACCOUNTS_HIST, "account")} USING (account)
LEFT JOIN {_current(CLIENTS_HIST, "client_id")} ON client_id = client
LEFT JOIN {_current(TERMINALS_HIST, "terminal_id")} ON terminal_id = terminal"""

_CARD_LOOKUP = "SELECT 1 FROM cards_hist c {} WHERE c.card_num = t.card_num"
_ACCOUNT_JOIN = "JOIN accounts_hist USING (account)"
_CLIENT_JOIN = f"{_ACCOUNT_JOIN} JOIN clients_hist p ON client_id = client AND p.effective_to = {OPEN_END}"
UNRESOLVED_TRANSACTIONS = f"""
SELECT DISTINCT * FROM (
    SELECT transaction_id, card_num, t.terminal,
        CASE WHEN card_num IS NULL THEN 'no_card'
             WHEN NOT EXISTS ({_CARD_LOOKUP.format("")}) THEN 'unknown_card'
             WHEN NOT EXISTS ({_CARD_LOOKUP.format(_ACCOUNT_JOIN)}) THEN 'unknown_account'
             WHEN NOT EXISTS ({_CARD_LOOKUP.format(_CLIENT_JOIN)}) THEN 'no_open_client'
        END AS owner_problem,
        CASE WHEN t.terminal IS NULL THEN 'no_terminal'
             WHEN m.terminal IS NULL THEN 'unknown_terminal'
             WHEN city IS NULL THEN 'no_city'
        END AS terminal_problem
    FROM fact_transactions t LEFT JOIN {TERMINAL_CITIES} m ON m.terminal = t.terminal)
WHERE owner_problem IS NOT NULL OR terminal_problem IS NOT NULL"""
