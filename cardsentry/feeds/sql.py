"""Reference SQL (DuckDB) that the tests use to cross-check the feed jobs.

These queries favour readability over scalability. They can't read workbooks, and can read text
files only if they are valid UTF-8.
"""

from cardsentry.schemas import TRANSACTION_COLUMNS

_CLASSIFIED_FILES = r"""(
    SELECT *,
        CASE WHEN name GLOB 'transactions_*.txt' THEN 'transactions'
             WHEN name GLOB 'terminals_*.xlsx' THEN 'terminals'
             WHEN name GLOB 'passport_b*.xlsx' THEN 'blacklist' END AS feed,
        try_strptime(regexp_extract(name, '_(\d{8})\.[a-z]+$', 1), '%d%m%Y')::DATE AS file_date,
        octet_length(content) AS size_bytes
    FROM (SELECT *, string_split(file_path, '/')[-1] AS name FROM landing_files))"""

_PARSED_LINES = rf"""(
    SELECT *,
        CASE WHEN len(f) <> 7 THEN 'field_count'
             WHEN f[1] = '' THEN 'missing_id'
             WHEN f[2] IS DISTINCT FROM try_strptime(f[2], '%Y-%m-%d %H:%M:%S')::VARCHAR
                THEN 'bad_time'
             WHEN NOT regexp_full_match(f[3], '(-?\d{{1,16}}(,\d\d?)?)?') THEN 'bad_amount'
        END AS reason
    FROM (
        SELECT *, string_split(line, ';') AS f FROM (
            SELECT file_path, file_date, unnest(lines) AS line,
                generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split_regex(try(decode(content)), '\r?\n') AS lines
                  FROM {_CLASSIFIED_FILES} WHERE feed = 'transactions' AND file_date IS NOT NULL)))
    WHERE line_no > 1 AND line <> '')"""

DISCOVER_LANDING_FILES = f"""
SELECT file_path, feed, file_date, size_bytes FROM {_CLASSIFIED_FILES} WHERE feed IS NOT NULL"""

FEED_COMPLETENESS = f"""
WITH found AS (
    SELECT *, CASE WHEN '/' IN file_path THEN split_part(file_path, '/', 1) ELSE '' END AS branch
    FROM ({DISCOVER_LANDING_FILES})),
feeds AS (SELECT DISTINCT branch, unnest(['transactions', 'terminals']) AS feed FROM found),
due AS (SELECT *, DATE '2024-02-29' + unnest([0, 1, 2]) AS file_date FROM feeds)
SELECT branch, feed, file_date, count(file_path) AS files,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
    CASE files WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status
FROM due LEFT JOIN found USING (branch, feed, file_date) GROUP BY branch, feed, file_date"""

ARCHIVE_LANDING_FILES = f"""
SELECT if(feed IS NULL, 'landing', 'archive') AS location,
    file_path || if(feed IS NULL, '', '.backup') AS path, size_bytes, sha256(content) AS sha256
FROM {_CLASSIFIED_FILES}"""

TRANSACTIONS_FEED_REJECTS = f"""
SELECT file_path, line_no, reason, line FROM {_PARSED_LINES} WHERE reason IS NOT NULL"""

_VALID_LINES = f"""(
    SELECT file_path, line_no, f[1] AS transaction_id, f[2]::TIMESTAMP AS transaction_date,
        replace(nullif(f[3], ''), ',', '.')::DECIMAL(18, 2) AS amount,
        nullif(f[4], '') AS card_num, nullif(f[5], '') AS oper_type,
        nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal, file_date
    FROM {_PARSED_LINES} WHERE reason IS NULL)"""

LOAD_TRANSACTIONS_FEED = f"""
SELECT * EXCLUDE (file_path, line_no)
FROM {_VALID_LINES} ANTI JOIN fact_transactions USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY file_date, file_path, line_no) = 1"""


def _column_conflicts_sql(column: str) -> str:
    return f"""
    SELECT file_path, line_no, transaction_id, '{column}' AS column_name,
        kept.{column}::VARCHAR AS kept_value, sent.{column}::VARCHAR AS dropped_value
    FROM sent JOIN kept USING (transaction_id) WHERE kept.{column} IS DISTINCT FROM sent.{column}"""


CONFLICTING_TRANSACTION_LINES = f"""
WITH sent AS {_VALID_LINES},
kept AS (SELECT * EXCLUDE confirmed_fraud FROM fact_transactions UNION ({LOAD_TRANSACTIONS_FEED}))
{" UNION ALL ".join(map(_column_conflicts_sql, TRANSACTION_COLUMNS))}"""

DEDUPLICATE_TRANSACTIONS = """
SELECT *, count(*) AS copies, transaction_date::DATE AS transaction_day
FROM fact_transactions GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
SELECT file_date, (file_date - transaction_day)::INT AS days_late,
    sum(copies)::BIGINT AS loaded_rows, count(*) AS transactions, count(DISTINCT card_num) AS cards,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM ({DEDUPLICATE_TRANSACTIONS}) GROUP BY ALL"""

CONSOLIDATE_BLACKLIST = """
SELECT passport_num, min(entry_date) AS first_entry, max(entry_date) AS last_entry,
    count(DISTINCT entry_date) AS entry_days, count(*) AS entry_rows,
    (SELECT count(DISTINCT client_id) FROM clients_hist c
     WHERE c.passport_num = b.passport_num AND effective_to = TIMESTAMP '9999-12-31') AS holders
FROM fact_blacklist b WHERE passport_num IS NOT NULL GROUP BY passport_num"""
