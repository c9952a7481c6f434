WITH links AS MATERIALIZED (SELECT * FROM ${drug_journal_links} WHERE n_pubmed > 0)
SELECT DISTINCT a.atccode AS target_atccode, b.atccode AS related_atccode
FROM links a JOIN links b USING (journal)
WHERE a.atccode <> b.atccode
