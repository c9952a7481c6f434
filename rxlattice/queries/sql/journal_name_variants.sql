SELECT journal,
       first(journal) OVER (
           PARTITION BY regexp_replace(lower(journal), '[^\pL\p{Nd}]', '', 'g')
           ORDER BY count(*) DESC, journal) AS standard_name,
       count(*) AS n_rows
FROM ${publications}
GROUP BY journal
