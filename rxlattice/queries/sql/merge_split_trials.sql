SELECT min(t.line_no) AS line_no,
       first(id ORDER BY t.line_no) FILTER (NOT generated) AS id,
       title, date,
       first(journal ORDER BY t.line_no) FILTER (journal <> '') AS journal,
       count(*) AS n_records
FROM ${checked_publications} t
WHERE source = 'clinical_trials' AND title <> ''
GROUP BY title, date, CASE WHEN date IS NULL THEN t.line_no END
