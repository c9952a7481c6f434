WITH dated AS MATERIALIZED (SELECT * FROM ${mentions} WHERE date IS NOT NULL)
SELECT t.atccode, t.line_no AS trial_line_no, t.journal, t.date AS trial_date,
       a.line_no AS article_line_no, (a.date - t.date)::INT AS lag_days
FROM dated t
LEFT JOIN dated a
    ON a.source = 'pubmed' AND a.atccode = t.atccode AND a.journal = t.journal AND a.date >= t.date
WHERE t.source = 'clinical_trials'
QUALIFY row_number() OVER (PARTITION BY t.atccode, t.line_no ORDER BY a.date, a.line_no) = 1
