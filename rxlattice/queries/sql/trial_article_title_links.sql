WITH sets AS (
    SELECT source, line_no, list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS words
    FROM ${publications}
),
members AS MATERIALIZED (SELECT source, line_no, len(words) AS size, unnest(words) AS word FROM sets)
SELECT t.line_no AS trial_line_no, a.line_no AS article_line_no,
       count(*) / (t.size + a.size - count(*)) AS similarity
FROM members t JOIN members a USING (word)
WHERE t.source = 'clinical_trials' AND a.source = 'pubmed'
GROUP BY t.line_no, a.line_no, t.size, a.size
HAVING similarity >= 0.8
