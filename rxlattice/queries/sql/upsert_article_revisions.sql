SELECT id, title, date, journal, revision_no
FROM ${article_states}
QUALIFY change_type = 'upsert'
    AND row_number() OVER (PARTITION BY id ORDER BY revised_at DESC NULLS LAST, revision_no DESC) = 1
