WITH names AS MATERIALIZED (SELECT DISTINCT name FROM ${dictionary} WHERE name IS NOT NULL),
endings AS (
    SELECT right(name, 5) FROM names WHERE regexp_full_match(name, '\pL{5,}')
    GROUP BY ALL HAVING count(*) >= 5
),
terms AS (
    SELECT word AS term, count(*) AS n_publications, count(DISTINCT journal) AS n_journals
    FROM ${title_words}
    WHERE right(word, 5) IN (SELECT * FROM endings)
    GROUP BY ALL
)
SELECT * FROM terms ANTI JOIN names ON contains(term, name) WHERE n_publications >= 2
