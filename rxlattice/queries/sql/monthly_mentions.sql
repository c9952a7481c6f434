SELECT atccode, date_trunc('month', date)::DATE AS month, count(*) AS n_mentions
FROM ${mentions}
WHERE date IS NOT NULL
GROUP BY ALL
