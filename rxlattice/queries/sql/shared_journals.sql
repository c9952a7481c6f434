WITH articles AS MATERIALIZED (SELECT * FROM ${mentions} WHERE source = 'pubmed'),
ranked AS (
    SELECT atccode, row_number() OVER (ORDER BY count(*) DESC, atccode) AS rank
    FROM articles
    GROUP BY atccode
),
links AS (SELECT DISTINCT atccode, rank, journal FROM articles JOIN ranked USING (atccode))
SELECT a.atccode AS atccode_a, b.atccode AS atccode_b, journal
FROM links a JOIN links b USING (journal)
WHERE a.rank = 1 AND b.rank = 2
