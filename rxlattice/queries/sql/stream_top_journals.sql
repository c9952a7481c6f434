SELECT (row_number() OVER (ORDER BY n_drugs DESC, journal))::INT AS rank, journal, n_drugs
FROM ${drugs_per_journal}
QUALIFY rank <= 10
