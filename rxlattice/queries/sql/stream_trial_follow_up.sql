WITH days AS MATERIALIZED (
    SELECT atccode, source, received_at::DATE AS day, count(*) AS n FROM ${mentions} GROUP BY ALL
)
SELECT t.atccode, t.day, t.n AS n_trials, coalesce(sum(a.n), 0)::BIGINT AS n_articles
FROM days t
LEFT JOIN days a
    ON a.source = 'pubmed' AND a.atccode = t.atccode AND a.day BETWEEN t.day AND t.day + 30
WHERE t.source = 'clinical_trials'
GROUP BY ALL
