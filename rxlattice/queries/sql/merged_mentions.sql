WITH raw AS (
    SELECT 'pubmed' AS source, * FROM ${merge_articles_job}
    UNION ALL
    SELECT 'clinical_trials', 'clinical_trials', line_no, 1, id, scientific_title, date, journal
    FROM clinical_trials
),
titles AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${cleaning} WHERE complete)
SELECT atccode, titles.* FROM titles JOIN ${dictionary} ON contains(lowered, name)
