WITH changes AS (
    SELECT *, CASE WHEN change_type = 'upsert' THEN to_json((title, date, journal)) END AS state
    FROM ${article_states}
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id ORDER BY revised_at NULLS FIRST, revision_no)
)
SELECT id, count(state) OVER timeline AS version_no, title, date, journal,
       revised_at AS valid_from, lead(revised_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY revised_at NULLS FIRST, revision_no)
QUALIFY state IS NOT NULL
