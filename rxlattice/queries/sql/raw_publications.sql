SELECT 'pubmed' AS source, line_no, id, title, date, journal, received_at FROM pubmed
UNION ALL
SELECT 'clinical_trials', line_no, id, scientific_title, date, journal, received_at
FROM clinical_trials
