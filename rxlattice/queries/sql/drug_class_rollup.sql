WITH levels AS (
    SELECT *, unnest(['code', 'class', 'group', 'all']) AS level,
           unnest([atccode, left(atccode, 3), left(atccode, 1), '']) AS prefix
    FROM ${mentions}
)
SELECT level, prefix, count(*) AS n_mentions, count(DISTINCT atccode) AS n_drugs,
       count(DISTINCT (source, line_no)) AS n_publications, count(DISTINCT journal) AS n_journals
FROM levels
GROUP BY ALL
