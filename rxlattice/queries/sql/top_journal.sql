SELECT journal, n_drugs, count(*) OVER (PARTITION BY n_drugs) AS n_tied
FROM ${drugs_per_journal}
ORDER BY n_drugs DESC, journal
LIMIT 1
