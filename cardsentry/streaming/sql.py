"""Reference SQL (DuckDB) that the tests use to verify the final output of the streaming jobs.

These queries favour simplicity over scalability.
"""

from cardsentry.analytics.sql import (
    IS_SUCCESSFUL_WITHDRAWAL,
    DISTINCT_TRANSACTIONS,
    total,
)
from cardsentry.feeds.sql import LOAD_TRANSACTIONS_FEED
from cardsentry.fraud import sql as fraud

STREAM_TRANSACTIONS_FEED = LOAD_TRANSACTIONS_FEED
STREAM_IMPOSSIBLE_TRAVEL = fraud.RULE_IMPOSSIBLE_TRAVEL
STREAM_AMOUNT_PROBING = fraud.RULE_AMOUNT_PROBING

STREAM_DOCUMENT_ALERTS = f"""
SELECT * FROM ({fraud.FRAUD_ALERTS}) WHERE event_type IN ('0', '1', '2')"""

STREAM_BLACKLIST_RESCREEN = f"""
SELECT *, (SELECT min(entry_date) FROM fact_blacklist WHERE passport_num = passport) AS first_entry
FROM ({fraud.RULE_BLACKLISTED_PASSPORT})"""

STREAM_TERMINAL_REJECTS = f"""
SELECT terminal, window_start, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    max(amount) FILTER (oper_result = 'REJECT') AS max_rejected
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, transaction_date) - to_minutes(unnest([0, 10]))
        AS window_start
    FROM {DISTINCT_TRANSACTIONS} WHERE terminal IS NOT NULL)
GROUP BY ALL HAVING rejects >= 3"""

STREAM_CARD_SESSIONS = f"""
WITH marked AS (
    SELECT *, transaction_date > lag(transaction_date) OVER w + INTERVAL 1200 SECOND AS opens
    FROM {DISTINCT_TRANSACTIONS} WHERE card_num IS NOT NULL WINDOW {fraud.CARD_WINDOW})
SELECT card_num, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
    count(*) AS operations, count(*) FILTER (oper_result = 'REJECT') AS rejects,
    {total(f"sum(amount) FILTER ({IS_SUCCESSFUL_WITHDRAWAL})")} AS withdrawn
FROM (SELECT *, count(*) FILTER (opens) OVER w AS session FROM marked WINDOW {fraud.CARD_WINDOW})
GROUP BY card_num, session"""
