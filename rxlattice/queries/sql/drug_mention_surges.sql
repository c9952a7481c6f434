SELECT atccode, month, n_mentions,
       coalesce(sum(n_mentions) OVER (
           PARTITION BY atccode ORDER BY month
           RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING
       ), 0) / 12 AS baseline
FROM ${monthly_mentions}
QUALIFY n_mentions >= 5
    AND n_mentions >= 3 * baseline - 1e-9
    AND month >= min(month) OVER () + INTERVAL 12 MONTHS
