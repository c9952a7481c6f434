WITH mentions AS MATERIALIZED ${drug_mentions}
SELECT 'MENTIONED_IN' AS relation, 'drug:' || atccode AS start_key, source || ':' || id AS end_key
FROM mentions
UNION
SELECT 'PUBLISHED_IN', source || ':' || id, 'journal:' || journal FROM mentions
