WITH links AS MATERIALIZED (
    SELECT journal, atccode, count(*) OVER (PARTITION BY journal) AS size
    FROM ${drug_journal_links}
    QUALIFY size >= 5
),
pairs AS (
    SELECT a.journal, b.journal AS other_journal, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM links a JOIN links b USING (atccode)
    WHERE a.journal <> b.journal
    GROUP BY a.journal, b.journal, a.size, b.size
)
SELECT journal,
       (row_number() OVER (PARTITION BY journal ORDER BY similarity DESC, other_journal))::INT AS rank,
       other_journal, n_shared, similarity
FROM pairs
QUALIFY rank <= 5
