WITH RECURSIVE links AS MATERIALIZED ${co_mention_links},
codes AS MATERIALIZED ${mention_counts},
walks AS (
    SELECT first(atccode ORDER BY n DESC, atccode) AS atccode, 0 AS hops FROM codes
    UNION
    SELECT b, hops + 1 FROM walks JOIN links ON atccode = a WHERE hops < (SELECT count(*) FROM codes)
),
nearest AS (SELECT atccode, min(hops) AS hops FROM walks GROUP BY atccode)
SELECT codes.atccode, own.hops, min(nearer.atccode) AS via
FROM codes
LEFT JOIN nearest own USING (atccode)
LEFT JOIN links ON a = codes.atccode
LEFT JOIN nearest nearer ON nearer.atccode = b AND nearer.hops = own.hops - 1
GROUP BY ALL
