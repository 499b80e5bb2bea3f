"""Reference SQL (DuckDB) for the analytical reports, used to cross-check results in tests.

These queries favour readability over scalability.
"""

from cardsentry.fraud.sql import (
    CARD_WINDOW,
    TERMINAL_CITIES,
    FRAUD_ALERTS,
    PATTERN_COLUMNS,
)
from cardsentry.history.sql import CURRENT, OPEN_END

DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM fact_transactions)"
IS_SUCCESSFUL_WITHDRAWAL = "oper_type = 'WITHDRAW' AND oper_result = 'SUCCESS'"

_TRANSACTIONS_WITH_CITY = f"(FROM {DISTINCT_TRANSACTIONS} LEFT JOIN {TERMINAL_CITIES} USING (terminal) WHERE card_num IS NOT NULL)"
_SEQUENCED_TRANSACTIONS = f"""(
    SELECT *, {PATTERN_COLUMNS}, row_number() OVER w AS n FROM {_TRANSACTIONS_WITH_CITY} WINDOW {CARD_WINDOW})"""
_FIRST_BLACKLIST_ENTRIES = "(SELECT passport_num, min(entry_date) AS first_entry FROM fact_blacklist GROUP BY 1)"


def total(sum_expr: str) -> str:
    """Return SQL that casts a monetary sum to the reports' decimal type, treating null as zero."""
    return f"coalesce({sum_expr}, 0)::DECIMAL(28, 2)"


def _trailing_window_sql(span_s: int) -> str:
    return f"""OVER (PARTITION BY card_num ORDER BY transaction_date
        RANGE BETWEEN INTERVAL {span_s - 1} SECOND PRECEDING AND CURRENT ROW)"""


ALERTS_DAILY_SUMMARY = f"""
SELECT ['day_rule', 'day', 'rule', 'total'][grouping(report_dt, event_type) + 1] AS level,
    report_dt, event_type, count(*) AS alerts, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT passport) AS passports
FROM ({FRAUD_ALERTS}) GROUP BY CUBE (report_dt, event_type)"""

CLIENT_ALERT_PROFILE = f"""
SELECT passport,
    {", ".join(f"count(*) FILTER (event_type = '{code}') AS alerts_{code}" for code in range(5))},
    count(DISTINCT event_type)::INT AS rules_hit, count(DISTINCT report_dt) AS alert_days,
    min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
    rank() OVER (ORDER BY count(DISTINCT event_type) DESC, count(*) DESC) AS priority
FROM ({FRAUD_ALERTS}) WHERE passport IS NOT NULL GROUP BY passport"""

ALERT_CASES = f"""
WITH marked AS (
    SELECT *, event_dt > lag(event_dt) OVER (PARTITION BY passport ORDER BY event_dt)
        + INTERVAL 86400 SECOND AS opens
    FROM ({FRAUD_ALERTS}) WHERE passport IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY event_dt) AS case_no
    FROM marked),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY passport, case_no, transaction_id) AS mention
    FROM numbered JOIN {DISTINCT_TRANSACTIONS} USING (transaction_id))
SELECT passport, min(event_dt) AS case_start, max(event_dt) AS case_end, count(*) AS alerts,
    count(DISTINCT transaction_id) AS transactions,
    string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types,
    {total("sum(amount) FILTER (mention = 1 AND oper_result = 'SUCCESS')")} AS amount_at_risk
FROM ranked GROUP BY passport, case_no"""

RULE_PRECISION = f"""
WITH alerts AS ({FRAUD_ALERTS}),
flags AS (
    SELECT event_type, transaction_id FROM alerts UNION SELECT 'any', transaction_id FROM alerts)
SELECT event_type, count(transaction_id) AS flagged, count(confirmed_fraud) AS reviewed,
    count(*) FILTER (confirmed_fraud) AS confirmed, confirmed / nullif(reviewed, 0) AS "precision",
    confirmed / (SELECT nullif(count(*), 0) FROM {DISTINCT_TRANSACTIONS} WHERE confirmed_fraud) AS recall
FROM (SELECT unnest(['0', '1', '2', '3', '4', 'any']) AS event_type)
LEFT JOIN flags USING (event_type) LEFT JOIN {DISTINCT_TRANSACTIONS} USING (transaction_id)
GROUP BY event_type"""

RULE_THRESHOLD_SWEEP = f"""
WITH limits AS (
    SELECT '3' AS event_type, unnest([600, 1800, 3600, 8600, 14400]) AS limit_s
    UNION ALL SELECT '4', unnest([300, 600, 1200, 2400, 3600])),
patterns AS (
    SELECT '3' AS code, card_num, gap_s + 1 AS least_limit_s FROM {_SEQUENCED_TRANSACTIONS} WHERE moved
    UNION ALL SELECT '4', card_num, tries_s FROM {_SEQUENCED_TRANSACTIONS} WHERE probed)
SELECT event_type, limit_s, count(card_num) AS transactions, count(DISTINCT card_num) AS cards
FROM limits LEFT JOIN patterns ON code = event_type AND least_limit_s <= limit_s GROUP BY ALL"""

TRAVEL_CITY_PAIRS = f"""
SELECT earlier_city AS from_city, city AS to_city, count(*) AS hops,
    count(DISTINCT card_num) AS cards, min(gap_s) AS min_gap_s, median(gap_s) AS median_gap_s
FROM {_SEQUENCED_TRANSACTIONS} WHERE moved AND gap_s < 8600 GROUP BY ALL"""

TRAVEL_WINDOW_CONFLICTS = f"""
SELECT transaction_id, card_num, transaction_date, city AS terminal_city,
    len(others) AS conflicts,
    date_diff('second', list_max(others).transaction_date, transaction_date) AS nearest_gap_s
FROM (
    SELECT *, [e FOR e IN recent IF e.n < n AND e.city <> city] AS others
    FROM (SELECT *, list(struct_pack(transaction_date, n, city)) {_trailing_window_sql(8600)} AS recent
          FROM {_SEQUENCED_TRANSACTIONS}))
WHERE oper_type <> 'PAYMENT' AND len(others) > 0"""

PROBING_RUNS = f"""
WITH marked AS (
    SELECT *, oper_result = 'REJECT' AND amount IS NOT NULL AS is_try,
        (lag(oper_result) OVER w = 'REJECT' AND amount < lag(amount) OVER w) IS NOT TRUE AS opens,
        lead(CASE WHEN {IS_SUCCESSFUL_WITHDRAWAL} THEN amount END) OVER w AS next_cash
    FROM {DISTINCT_TRANSACTIONS} WHERE card_num IS NOT NULL WINDOW {CARD_WINDOW}),
tries AS (
    SELECT *, count(*) FILTER (opens) OVER w AS run FROM marked WHERE is_try WINDOW {CARD_WINDOW})
SELECT arg_max(transaction_id, amount) AS first_transaction_id, card_num,
    min(transaction_date) AS started_at, count(*) AS tries,
    date_diff('second', started_at, max(transaction_date)) AS span_s,
    max(amount) AS first_amount, min(amount) AS last_amount,
    CASE WHEN first(next_cash ORDER BY amount) < last_amount THEN first(next_cash ORDER BY amount)
    END AS cashed_amount
FROM tries GROUP BY card_num, run HAVING count(*) >= 3"""

CARD_VELOCITY = f"""
SELECT transaction_id, card_num, transaction_date,
    date_diff('second', lag(transaction_date) OVER w, transaction_date) AS gap_s,
    count(*) FILTER (oper_result = 'REJECT') {_trailing_window_sql(1200)} AS rejects_20m,
    count(*) {_trailing_window_sql(3600)} AS ops_1h, count(*) {_trailing_window_sql(86400)} AS ops_24h,
    {total(f"sum(amount) FILTER ({IS_SUCCESSFUL_WITHDRAWAL}) {_trailing_window_sql(86400)}")} AS withdrawn_24h
FROM {DISTINCT_TRANSACTIONS} WHERE card_num IS NOT NULL WINDOW {CARD_WINDOW}"""

TERMINAL_RISK_RANKING = f"""
WITH counted AS (
    SELECT city, terminal, count(*) AS transactions, count(flag) AS flagged
    FROM {DISTINCT_TRANSACTIONS} JOIN {TERMINAL_CITIES} USING (terminal)
    LEFT JOIN (SELECT DISTINCT transaction_id, 1 AS flag FROM ({FRAUD_ALERTS})
               WHERE event_type IN ('3', '4')) USING (transaction_id)
    GROUP BY ALL)
SELECT city AS terminal_city,
    row_number() OVER (PARTITION BY city ORDER BY flagged DESC, transactions, terminal)::INT
        AS city_rank,
    terminal AS terminal_id, transactions, flagged, flagged / transactions AS flagged_share
FROM counted WHERE city IS NOT NULL AND flagged > 0 QUALIFY city_rank <= 10"""

COMPROMISED_TERMINALS = """
SELECT terminal,
    count(DISTINCT card_num) FILTER (
        transaction_date < first_fraud AND transaction_date >= first_fraud - INTERVAL 7 DAY
    ) AS victim_cards,
    count(DISTINCT card_num) AS all_cards, victim_cards / all_cards AS victim_share
FROM (
    SELECT *, min(transaction_date) FILTER (confirmed_fraud) OVER (PARTITION BY card_num)
        AS first_fraud
    FROM fact_transactions WHERE card_num IS NOT NULL)
WHERE terminal IS NOT NULL GROUP BY terminal HAVING victim_cards >= 2"""

BLACKLIST_EXPOSURE = f"""
SELECT passport_num AS passport, first_entry,
    count(*) FILTER (transaction_date < first_entry) AS ops_before,
    {total("sum(amount) FILTER (transaction_date < first_entry)")} AS amount_before,
    count(*) FILTER (transaction_date >= first_entry) AS ops_since,
    {total("sum(amount) FILTER (transaction_date >= first_entry)")} AS amount_since
FROM (
    SELECT DISTINCT passport_num, first_entry, transaction_id, transaction_date, amount
    FROM clients_hist p JOIN {_FIRST_BLACKLIST_ENTRIES} USING (passport_num)
    LEFT JOIN accounts_hist ON client = client_id LEFT JOIN cards_hist USING (account)
    LEFT JOIN (FROM fact_transactions WHERE oper_result = 'SUCCESS') USING (card_num)
    WHERE p.effective_to = {OPEN_END})
GROUP BY passport_num, first_entry"""

BLACKLIST_FORMER_PASSPORTS = f"""
WITH listed AS (FROM clients_hist JOIN {_FIRST_BLACKLIST_ENTRIES} USING (passport_num))
SELECT client_id, passport_num AS former_passport, first_entry, max(effective_to) AS held_until,
    first_entry <= held_until AS listed_while_held
FROM listed
WHERE client_id IN (SELECT client_id FROM clients_hist WHERE {CURRENT})
    AND client_id NOT IN (SELECT client_id FROM listed WHERE effective_to = {OPEN_END})
GROUP BY client_id, passport_num, first_entry"""

EXPIRING_DOCUMENTS = f"""
WITH used AS (
    FROM (FROM accounts_hist WHERE {CURRENT})
    LEFT JOIN (FROM cards_hist WHERE {CURRENT}) USING (account)
    LEFT JOIN fact_transactions USING (card_num))
SELECT kind, holder, expires_on, count(DISTINCT transaction_id) AS transactions,
    max(transaction_date) AS last_used
FROM (
    SELECT 'account' AS kind, account AS holder, valid_to AS expires_on, transaction_id,
        transaction_date
    FROM used
    UNION ALL
    SELECT 'passport', client_id, passport_valid_to, transaction_id, transaction_date
    FROM (FROM clients_hist WHERE {CURRENT}) LEFT JOIN used ON client = client_id)
WHERE expires_on BETWEEN DATE '2024-03-03' AND DATE '2024-04-01' GROUP BY ALL"""

APPROX_HEAVY_HITTERS = f"""
WITH rejected AS (FROM {DISTINCT_TRANSACTIONS} WHERE oper_result = 'REJECT')
SELECT kind, item, count(*) AS rejects
FROM (SELECT 'card' AS kind, card_num AS item FROM rejected
      UNION ALL SELECT 'terminal', terminal FROM rejected)
WHERE item IS NOT NULL GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM rejected)"""
