WITH links AS MATERIALIZED (
    SELECT * FROM ${drug_journal_links}
    QUALIFY sum(n_clinical_trials) OVER (PARTITION BY journal) = 0
)
SELECT a.atccode AS target_atccode, b.atccode AS related_atccode, count(*) AS n_journals
FROM links a JOIN links b USING (journal)
WHERE a.atccode <> b.atccode
GROUP BY ALL
