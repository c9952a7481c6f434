WITH mentions AS MATERIALIZED ${mentions},
widest AS (
    SELECT atccode, count(DISTINCT journal) AS n_journals
    FROM mentions
    GROUP BY atccode, drug_position
    ORDER BY n_journals DESC, drug_position
    LIMIT 1
)
SELECT atccode, n_journals, journal, count(*) AS repeats
FROM mentions JOIN widest USING (atccode)
GROUP BY atccode, n_journals, id, title, date, journal
ORDER BY repeats DESC, min((source <> 'pubmed', line_no))
LIMIT 1
