SELECT journal,
       (row_number() OVER (PARTITION BY journal ORDER BY count(*) DESC, atccode))::INT AS rank,
       atccode, count(*) AS n_mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY journal) AS share
FROM ${mentions}
GROUP BY journal, atccode
QUALIFY rank <= 3
