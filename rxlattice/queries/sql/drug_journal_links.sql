SELECT atccode, journal,
       count(*) FILTER (source = 'pubmed') AS n_pubmed,
       count(*) FILTER (source = 'clinical_trials') AS n_clinical_trials,
       min(date) AS first_date, max(date) AS last_date
FROM ${mentions}
GROUP BY ALL
