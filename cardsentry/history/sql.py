"""Reference SQL (DuckDB) that the tests use to cross-check the history jobs.

These queries favour readability over scalability. Each builder takes the names of its input tables.
"""

OPEN_END = "TIMESTAMP '9999-12-31'"
CURRENT = f"effective_to = {OPEN_END} AND deleted_flg = 'N'"
RUN_TIME = "TIMESTAMP '2024-03-02 23:57:00'"
_AS_OF_TIME = "TIMESTAMP '2024-02-15'"
_ONE_SECOND = "INTERVAL 1 SECOND"
_CHANGE_TIME = "coalesce(update_dt, create_dt)"

_CLIENT_ATTRIBUTES = [
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
]
_TERMINAL_ATTRIBUTES = ["terminal_type", "terminal_city", "terminal_address"]
_COLUMNS = {
    "accounts": ["account", "valid_to", "client"],
    "cards": ["card_num", "account"],
    "clients": ["client_id", *_CLIENT_ATTRIBUTES],
    "terminals": ["terminal_id", *_TERMINAL_ATTRIBUTES],
}
_BUSINESS_KEYS = {
    "accounts": "account",
    "cards": "account",
    "clients": "client_id",
    "terminals": "terminal_id",
}
_TRACKED_COLUMNS = {
    "accounts": ["client"],
    "cards": ["card_num"],
    "clients": ["passport_num"],
    "terminals": _TERMINAL_ATTRIBUTES,
}
DIMENSIONS = list(_COLUMNS)


def _get_schema_name(name: str) -> str:
    return "BANK" if name in ("accounts", "cards", "clients") else "MART"


def stored_watermark_sql(name: str) -> str:
    """Build SQL for the stored watermark of a dimension or the report, null if missing."""
    return f"""(SELECT max(max_update_dt) FROM load_marks
        WHERE schema_name = '{_get_schema_name(name)}' AND table_name = '{name.upper()}')"""


def mark(name: str) -> str:
    """Build SQL for the watermark a load starts from, defaulting to 1800-01-01."""
    return f"coalesce({stored_watermark_sql(name)}, TIMESTAMP '1800-01-01')"


def advanced_watermark_sql(
    name: str, source: str, time_expr: str = _CHANGE_TIME
) -> str:
    """Build SQL for the watermark after `source` has been loaded."""
    return f"""coalesce((SELECT max({time_expr}) FROM {source} WHERE {time_expr} > {mark(name)}),
        {stored_watermark_sql(name)}, TIMESTAMP '1900-01-01')"""


def desc_nulls_last_sql(columns: list[str]) -> str:
    """Build an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def _null_safe_equals_sql(columns: list[str]) -> str:
    return " AND ".join(
        f"s.{column} IS NOT DISTINCT FROM h.{column}" for column in columns
    )


def _source_snapshot_sql(name: str, source: str | None = None) -> str:
    source = source or f"src_{name}"
    if name == "terminals":
        return f"(SELECT * FROM {source} WHERE create_dt = (SELECT max(create_dt) FROM {source}))"
    if name == "clients":
        expiry_expr = (
            "coalesce(passport_valid_to, DATE '9999-12-31') AS passport_valid_to"
        )
        return f"(SELECT * REPLACE ({expiry_expr}) FROM {source})"
    return source


def _staged_changes_sql(name: str, key: str, snapshot: str, since: str) -> str:
    return f"""SELECT *, {_CHANGE_TIME} AS changed_at FROM {snapshot}
        WHERE {_CHANGE_TIME} > {since} AND {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY {desc_nulls_last_sql([_CHANGE_TIME, *_COLUMNS[name]])}) = 1"""


def merge_history_sql(
    name: str,
    source: str | None = None,
    history: str | None = None,
    since: str | None = None,
    run_time: str = RUN_TIME,
    key: str | None = None,
    tracked: list[str] | None = None,
) -> str:
    """Build SQL for a dimension's history after an incremental SCD2 merge."""
    key = key or _BUSINESS_KEYS[name]
    history = history or f"{name}_hist"
    snapshot = _source_snapshot_sql(name, source)
    select_list = ", ".join(f"h.{column}" for column in _COLUMNS[name])
    return f"""
    WITH staged AS ({_staged_changes_sql(name, key, snapshot, since or mark(name))}),
    changed AS (
        SELECT * FROM staged s WHERE NOT EXISTS (
            SELECT 1 FROM {history} h
            WHERE {CURRENT} AND {_null_safe_equals_sql([key, *(tracked or _TRACKED_COLUMNS[name])])})),
    versions AS (
        SELECT *, {CURRENT} AND {key} IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {snapshot} s WHERE s.{key} = h.{key}) AS gone
        FROM {history} h)
    SELECT {select_list}, effective_from,
        CASE WHEN gone THEN {run_time} - {_ONE_SECOND}
             WHEN effective_to = {OPEN_END} AND changed_at IS NOT NULL THEN changed_at - {_ONE_SECOND}
             ELSE effective_to END AS effective_to,
        deleted_flg
    FROM versions h LEFT JOIN changed s ON s.{key} = h.{key}
    UNION ALL SELECT {select_list}, {run_time}, {OPEN_END}, 'Y' FROM versions h WHERE gone
    UNION ALL SELECT {select_list}, changed_at, {OPEN_END}, 'N' FROM changed h"""


def _union_dimensions_sql(build_query, names: list[str] = DIMENSIONS) -> str:
    return " UNION ALL ".join(
        f"({build_query(name, _BUSINESS_KEYS[name])})" for name in names
    )


def _classify_changes_sql(name: str, key: str) -> str:
    versions_sql = f"SELECT 1 FROM {name}_hist h WHERE h.{key} = s.{key}"
    return f"""
    SELECT '{name}' AS dimension, {key} AS business_key,
        CASE WHEN NOT EXISTS ({versions_sql}) THEN 'new'
             WHEN NOT EXISTS ({versions_sql} AND {CURRENT}) THEN 'reopened'
             WHEN EXISTS ({versions_sql} AND {CURRENT} AND {_null_safe_equals_sql(_TRACKED_COLUMNS[name])}) THEN 'unchanged'
             ELSE 'changed' END AS action,
        changed_at AS effective_dt
    FROM ({_staged_changes_sql(name, key, _source_snapshot_sql(name), mark(name))}) s
    UNION ALL
    SELECT DISTINCT '{name}', {key}, 'deleted', {RUN_TIME} FROM {name}_hist
    WHERE {CURRENT} AND {key} NOT IN (SELECT {key} FROM {_source_snapshot_sql(name)})"""


def _extract_counts_sql(name: str, key: str) -> str:
    staged_filter = f"FILTER (WHERE {_CHANGE_TIME} > {mark(name)})"
    return f"""
    SELECT '{name.upper()}' AS source_table, {key} AS business_key, count(*) AS source_rows,
        count(*) {staged_filter} AS staged_rows, max({_CHANGE_TIME}) {staged_filter} AS last_staged_dt
    FROM src_{name} GROUP BY {key}"""


def _deleted_keys_sql(name: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS dimension, {key} AS business_key, count(*) AS versions,
        max(effective_from) AS last_effective_from,
        CASE WHEN bool_or({CURRENT}) THEN 'to_delete'
             WHEN bool_or(effective_to = {OPEN_END} AND deleted_flg = 'Y') THEN 'deleted'
             ELSE 'closed' END AS status
    FROM {name}_hist WHERE {key} NOT IN (SELECT {key} FROM {_source_snapshot_sql(name)}) GROUP BY {key}"""


def _drift_sql(name: str, key: str) -> str:
    column_diffs_sql = "".join(
        f"""UNION SELECT '{name}', {key}, '{c}', s.{c}::VARCHAR, h.{c}::VARCHAR
        FROM s JOIN h USING ({key}) WHERE s.{c} IS DISTINCT FROM h.{c} """
        for c in _COLUMNS[name][1:]
    )
    return f"""
    WITH s AS (SELECT * FROM {_source_snapshot_sql(name)} WHERE {_CHANGE_TIME} <= {mark(name)}),
    h AS (SELECT * FROM {name}_hist WHERE {CURRENT})
    SELECT '{name}' AS dimension, {key} AS business_key, '*' AS column_name,
        NULL::VARCHAR AS source_value, NULL::VARCHAR AS history_value
    FROM s ANTI JOIN h USING ({key}) {column_diffs_sql}"""


def _integrity_violations_sql(name: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS dimension, {key} AS business_key, count(*) AS versions,
        sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) FILTER (effective_to = {OPEN_END}) AS open_versions,
        count(*) FILTER (effective_to < effective_from) AS inverted,
        count(*) FILTER (effective_from <= earlier_end) AS overlap_count,
        count(*) FILTER (effective_from > earlier_end + {_ONE_SECOND}) AS gap_count
    FROM (
        SELECT *, lag(effective_to) OVER (
            PARTITION BY {key} ORDER BY effective_from, effective_to) AS earlier_end
        FROM (SELECT *, count(*) AS copies FROM {name}_hist GROUP BY ALL))
    GROUP BY {key}
    HAVING open_versions <> 1 OR greatest(repeated_rows, inverted, overlap_count, gap_count) > 0"""


def _broken_references_sql(child: str, key: str, foreign_key: str, parent: str) -> str:
    versions_sql = f"SELECT 1 FROM {parent}_hist p WHERE p.{_BUSINESS_KEYS[parent]} = c.{foreign_key}"
    return f"""
    SELECT DISTINCT '{child}' AS dimension, {key} AS business_key, {foreign_key} AS parent_key,
        CASE WHEN {foreign_key} IS NULL THEN 'empty'
             WHEN NOT EXISTS ({versions_sql}) THEN 'unknown'
             WHEN EXISTS ({versions_sql} AND effective_to = {OPEN_END}) THEN 'deleted'
             ELSE 'closed' END AS status
    FROM {child}_hist c WHERE {CURRENT} AND NOT EXISTS ({versions_sql} AND {CURRENT})"""


def _watermark_row_sql(name: str, key: str) -> str:
    return f"""SELECT '{_get_schema_name(name)}' AS schema_name, '{name.upper()}' AS table_name,
        {advanced_watermark_sql(name, f"src_{name}")} AS reached"""


def _field_changes_sql(column: str) -> str:
    return f"""
    SELECT client_id, effective_from AS changed_at, '{column}' AS column_name,
        (lag({column}) OVER w)::VARCHAR AS old_value, {column}::VARCHAR AS new_value
    FROM kept WINDOW w AS (PARTITION BY client_id ORDER BY effective_from)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""


ACCOUNTS_HISTORY_LOAD = merge_history_sql("accounts")
CARDS_HISTORY_LOAD = merge_history_sql("cards")
CLIENTS_HISTORY_LOAD = merge_history_sql("clients")
TERMINALS_HISTORY_LOAD = merge_history_sql("terminals")
CLIENTS_HISTORY_ALL_COLUMNS = merge_history_sql("clients", tracked=_CLIENT_ATTRIBUTES)
CARDS_HISTORY_BY_CARD = merge_history_sql("cards", key="card_num", tracked=["account"])

CLASSIFY_DIMENSION_CHANGES = _union_dimensions_sql(_classify_changes_sql)
EXTRACT_SOURCE_TABLES = _union_dimensions_sql(
    _extract_counts_sql, ["accounts", "cards", "clients"]
)
DELETED_SOURCE_KEYS = _union_dimensions_sql(_deleted_keys_sql)
SOURCE_HISTORY_DRIFT = _union_dimensions_sql(_drift_sql, ["accounts", "clients"])
HISTORY_INTEGRITY_AUDIT = _union_dimensions_sql(_integrity_violations_sql)

BROKEN_DIMENSION_LINKS = f"""{_broken_references_sql("cards", "card_num", "account", "accounts")}
UNION ALL {_broken_references_sql("accounts", "account", "client", "clients")}"""

ADVANCE_LOAD_MARKS = f"""
SELECT schema_name, table_name, coalesce(reached, m.max_update_dt) AS max_update_dt,
    CASE WHEN m.max_update_dt IS NULL THEN 'inserted'
         WHEN reached > m.max_update_dt THEN 'advanced' ELSE 'kept' END AS action
FROM load_marks m FULL JOIN ({_union_dimensions_sql(_watermark_row_sql)}) USING (schema_name, table_name)"""

STAGE_CHANGED_CLIENTS = f"""
SELECT * REPLACE ({_CHANGE_TIME} AS update_dt) FROM {_source_snapshot_sql("clients")}
WHERE {_CHANGE_TIME} > {mark("clients")}"""

ACCOUNTS_CURRENT_UPSERT = f"""
WITH h AS (
    SELECT account, valid_to, client, effective_from AS changed_at FROM accounts_hist
    WHERE {CURRENT}
    QUALIFY row_number() OVER (PARTITION BY account
        ORDER BY {desc_nulls_last_sql(["effective_from", "valid_to", "client"])}) = 1),
written AS (
    SELECT account, s.valid_to, s.client, {_CHANGE_TIME} AS changed_at,
        CASE WHEN h.changed_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM src_accounts s LEFT JOIN h USING (account)
    WHERE {_CHANGE_TIME} > {mark("accounts")}
        AND (h.changed_at IS NULL OR NOT ({_null_safe_equals_sql(["valid_to", "client"])})))
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM h SEMI JOIN src_accounts USING (account) ANTI JOIN written USING (account)"""

_TERMINAL_SNAPSHOT_CTES = f"""
WITH lists AS (
    SELECT create_dt, row_number() OVER (ORDER BY create_dt) AS n FROM src_terminals GROUP BY 1),
listed AS (
    SELECT * FROM src_terminals JOIN lists USING (create_dt)
    QUALIFY row_number() OVER (
        PARTITION BY n, terminal_id ORDER BY {desc_nulls_last_sql([_CHANGE_TIME, *_TERMINAL_ATTRIBUTES])}) = 1)"""

TERMINAL_LIST_TURNOVER = f"""{_TERMINAL_SNAPSHOT_CTES},
compared AS (
    SELECT coalesce(s.n, h.n + 1) AS n, s.n AS now, h.n AS earlier, {_null_safe_equals_sql(_TERMINAL_ATTRIBUTES)} AS alike
    FROM listed s FULL JOIN listed h ON h.n = s.n - 1 AND h.terminal_id = s.terminal_id)
SELECT create_dt, count(now) AS listed, count(*) FILTER (earlier IS NULL) AS added,
    count(now + earlier) FILTER (NOT alike) AS changed, count(*) FILTER (now IS NULL) AS removed
FROM compared JOIN lists USING (n) GROUP BY create_dt"""

TERMINALS_HISTORY_REPLAY = f"""{_TERMINAL_SNAPSHOT_CTES},
starts AS (
    SELECT s.*, n AS start_n, 'N' AS deleted_flg FROM listed s
    ANTI JOIN listed h ON h.n = s.n - 1 AND {_null_safe_equals_sql(_COLUMNS["terminals"])}
    UNION ALL
    SELECT s.*, n + 1, 'Y' FROM listed s
    ANTI JOIN listed h ON h.n = s.n + 1 AND h.terminal_id = s.terminal_id)
SELECT {", ".join(_COLUMNS["terminals"])}, l.create_dt AS effective_from,
    coalesce(lead(l.create_dt) OVER (PARTITION BY terminal_id ORDER BY l.n) - {_ONE_SECOND}, {OPEN_END})
        AS effective_to,
    deleted_flg
FROM starts JOIN lists l ON l.n = start_n"""

HISTORY_INTERVAL_REPAIR = f"""
WITH kept AS (
    SELECT * FROM cards_hist
    QUALIFY row_number() OVER (PARTITION BY account, effective_from
        ORDER BY effective_to DESC, deleted_flg, card_num DESC NULLS LAST) = 1)
SELECT card_num, account, effective_from, new_end AS effective_to, deleted_flg,
    new_end <> old_end AS repaired
FROM (
    SELECT *, effective_to AS old_end, coalesce(
        lead(effective_from) OVER (PARTITION BY account ORDER BY effective_from) - {_ONE_SECOND},
        effective_to) AS new_end
    FROM kept)"""

HISTORY_ROLLBACK = f"""
SELECT * REPLACE (CASE WHEN reopened THEN {OPEN_END} ELSE effective_to END AS effective_to)
FROM (
    SELECT *, rank() OVER (PARTITION BY client_id ORDER BY effective_from DESC) = 1
        AND effective_to >= {_AS_OF_TIME} AND effective_to <> {OPEN_END} AS reopened
    FROM clients_hist WHERE effective_from <= {_AS_OF_TIME})"""

_VALID_AS_OF = (
    f"deleted_flg = 'N' AND {_AS_OF_TIME} BETWEEN effective_from AND effective_to"
)
HISTORY_SNAPSHOT_AS_OF = f"""
SELECT DISTINCT card_num, account, valid_to, client, passport_num, passport_valid_to, phone
FROM (FROM cards_hist WHERE {_VALID_AS_OF} AND card_num IS NOT NULL)
LEFT JOIN (FROM accounts_hist WHERE {_VALID_AS_OF}) USING (account)
LEFT JOIN (FROM clients_hist WHERE {_VALID_AS_OF}) ON client = client_id"""

CARD_OWNERSHIP_TIMELINE = f"""
WITH pieces AS (
    SELECT DISTINCT struct_pack(card_num, account, client_id, passport_num) AS owner,
        greatest(c.effective_from, a.effective_from, p.effective_from) AS since,
        least(c.effective_to, a.effective_to, p.effective_to) AS until
    FROM cards_hist c JOIN accounts_hist a USING (account) JOIN clients_hist p ON client = client_id
    WHERE card_num IS NOT NULL AND since <= until
        AND c.deleted_flg = 'N' AND a.deleted_flg = 'N' AND p.deleted_flg = 'N'),
starts AS (
    FROM pieces s ANTI JOIN pieces o
    ON o.owner = s.owner AND o.since < s.since AND o.until + {_ONE_SECOND} >= s.since),
ends AS (
    FROM pieces e ANTI JOIN pieces o
    ON o.owner = e.owner AND o.until > e.until AND o.since - {_ONE_SECOND} <= e.until)
SELECT s.owner.card_num, s.owner.account, s.owner.client_id, s.owner.passport_num,
    s.since AS valid_from, min(e.until) AS valid_until
FROM starts s JOIN ends e ON e.owner = s.owner AND e.until >= s.since GROUP BY ALL"""

CLIENT_CHANGE_LOG = f"""
WITH kept AS (
    SELECT * FROM clients_hist
    QUALIFY row_number() OVER (PARTITION BY client_id, effective_from
        ORDER BY {desc_nulls_last_sql(["effective_to", *_CLIENT_ATTRIBUTES, "deleted_flg"])}) = 1)
{" UNION ALL ".join(f"({_field_changes_sql(column)})" for column in [*_CLIENT_ATTRIBUTES, "deleted_flg"])}"""
