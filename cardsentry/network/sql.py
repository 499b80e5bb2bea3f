"""Reference SQL (DuckDB) for the network analyses, used to cross-check results in tests.

These queries favour simplicity over scalability.
"""

_LINKED_CLIENTS_CTE = """
WITH RECURSIVE shares AS (
    SELECT client_id, 'passport' AS kind, passport_num AS thing FROM clients_hist
    UNION SELECT client_id, 'phone', phone FROM clients_hist
    UNION SELECT client, 'account', account FROM accounts_hist
        WHERE client IN (SELECT client_id FROM clients_hist)),
links AS (
    SELECT DISTINCT a.client_id AS client_id, b.client_id AS other
    FROM shares a JOIN shares b USING (kind, thing)),
listed AS (
    SELECT DISTINCT client_id FROM clients_hist SEMI JOIN fact_blacklist USING (passport_num))
"""

LINKED_CLIENT_GROUPS = f"""{_LINKED_CLIENTS_CTE},
reach AS (
    SELECT client_id AS origin, client_id FROM clients_hist
    UNION SELECT origin, other FROM reach JOIN links USING (client_id))
SELECT origin AS client_id, min(r.client_id) AS group_id, count(*) AS group_size,
    count(l.client_id) AS blacklisted_members
FROM reach r LEFT JOIN listed l ON l.client_id = r.client_id GROUP BY origin"""

BLACKLIST_LINK_DISTANCE = f"""{_LINKED_CLIENTS_CTE},
nearest(client_id, distance, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM listed
    UNION ALL
    SELECT other, min(distance) + 1, min(nearest_listed) FROM nearest JOIN links USING (client_id)
    WHERE other NOT IN (SELECT client_id FROM recurring.nearest) GROUP BY other)
SELECT * FROM nearest"""

CARD_TERMINAL_RISK_SPREAD = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT card_num, terminal FROM fact_transactions
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
ways AS (
    SELECT 'card' AS node_type, card_num AS node_id, 'terminal' AS to_type, terminal AS to_id
    FROM pairs UNION ALL SELECT 'terminal', terminal, 'card', card_num FROM pairs),
nodes AS (
    SELECT node_type, node_id, count(*) AS links,
        (node_type = 'card' AND EXISTS (
            SELECT 1 FROM fact_transactions WHERE confirmed_fraud AND card_num = node_id
        ))::DOUBLE AS base
    FROM ways GROUP BY node_type, node_id),
steps AS (
    SELECT 0 AS step, node_type, node_id, links, base AS risk FROM nodes
    UNION ALL
    SELECT step + 1, n.node_type, n.node_id, n.links, 0.15 * base + 0.85 * sum(risk / s.links)
    FROM steps s JOIN ways w USING (node_type, node_id)
    JOIN nodes n ON n.node_type = to_type AND n.node_id = to_id
    WHERE step < 10 GROUP BY step, n.node_type, n.node_id, n.links, base)
SELECT node_type, node_id, links, risk FROM steps WHERE step = 10"""
