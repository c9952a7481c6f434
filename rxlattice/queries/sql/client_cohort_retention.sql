WITH purchases AS (
    SELECT client_id, date,
           date_trunc('month', min(date) OVER (PARTITION BY client_id))::DATE AS cohort_month
    FROM transaction_lines
    WHERE prod_qty > 0 AND date IS NOT NULL AND client_id IS NOT NULL
),
counts AS (
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
           count(DISTINCT client_id) AS n_clients
    FROM purchases
    GROUP BY ALL
)
SELECT *, n_clients / first(n_clients) OVER (PARTITION BY cohort_month ORDER BY months_since)
              AS retention
FROM counts
