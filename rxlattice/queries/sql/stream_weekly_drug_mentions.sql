SELECT atccode, date_trunc('week', date)::DATE AS week_start,
       count(*) FILTER (source = 'pubmed') AS n_pubmed,
       count(*) FILTER (source = 'clinical_trials') AS n_clinical_trials
FROM ${mentions}
WHERE date IS NOT NULL
GROUP BY ALL
