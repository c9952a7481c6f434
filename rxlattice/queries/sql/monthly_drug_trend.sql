WITH totals AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS n FROM ${publications} GROUP BY ALL
)
SELECT atccode, month, n_mentions,
       (sum(n_mentions) OVER (
           PARTITION BY atccode ORDER BY month RANGE INTERVAL 11 MONTHS PRECEDING
       ))::BIGINT AS n_trailing_year,
       n_mentions / n AS share
FROM ${monthly_mentions} JOIN totals USING (month)
