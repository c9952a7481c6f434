WITH revisions AS (
    WITH raw AS (SELECT DISTINCT * FROM pubmed_revisions) SELECT * FROM ${cleaning}
)
SELECT id, title, date, journal, revised_at, revision_no, change_type
FROM revisions
WHERE NOT generated AND (change_type = 'delete' OR change_type = 'upsert' AND complete)
UNION ALL
SELECT *, NULL, NULL, 'upsert' FROM ${starting_articles}
