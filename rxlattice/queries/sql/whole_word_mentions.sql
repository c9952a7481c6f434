WITH pieces AS (SELECT *, string_split(lowered, name) AS around FROM ${mentions})
SELECT DISTINCT atccode, source, line_no, id, journal
FROM (SELECT *, unnest(range(1, len(around))) AS n FROM pieces)
WHERE NOT regexp_matches(
    right(CASE WHEN n > 1 THEN name ELSE '' END || around[n], 1)
        || left(around[n + 1] || CASE WHEN n + 1 < len(around) THEN name ELSE '' END, 1),
    '[\pL\p{Nd}]')
