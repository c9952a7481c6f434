WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT {kind: 'drug', name: atccode} AS a, {kind: 'journal', name: journal} AS b, count(*) AS n
    FROM ${mentions}
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS share, count(DISTINCT a) OVER () AS n_nodes
    FROM (SELECT a, b, n FROM pairs UNION ALL SELECT b, a, n FROM pairs)
),
scores AS (
    SELECT DISTINCT 0 AS step, a AS node, 1 / n_nodes AS score FROM links
    UNION ALL
    SELECT step + 1, b, 0.15 / n_nodes + 0.85 * sum(score * share)
    FROM scores JOIN links ON node = a
    WHERE step < 20
    GROUP BY step, b, n_nodes
)
SELECT node.kind AS kind, node.name AS name, score FROM scores WHERE step = 20
