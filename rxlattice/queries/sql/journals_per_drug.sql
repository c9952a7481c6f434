SELECT atccode, count(DISTINCT journal) AS n_journals,
       count(*) FILTER (source = 'pubmed') AS n_pubmed,
       count(*) FILTER (source = 'clinical_trials') AS n_clinical_trials,
       min(date) AS first_date, max(date) AS last_date
FROM ${dictionary} LEFT JOIN ${drug_mentions} USING (atccode)
GROUP BY ALL
