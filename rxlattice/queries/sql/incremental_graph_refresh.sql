WITH names AS MATERIALIZED ${dictionary},
before AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${starting_articles}),
after AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${upsert_article_revisions}),
old AS (
    SELECT atccode, id, struct_pack(title, date, journal) AS was
    FROM before JOIN names ON contains(lowered, name)
),
new AS (
    SELECT atccode, id, struct_pack(title, date, journal) AS now
    FROM after JOIN names ON contains(lowered, name)
)
SELECT atccode, id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'updated' END AS change,
       unnest(coalesce(now, was))
FROM old FULL JOIN new USING (atccode, id)
WHERE was IS DISTINCT FROM now
