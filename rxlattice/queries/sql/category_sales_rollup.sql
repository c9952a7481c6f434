WITH pairs AS (
    SELECT *, date_trunc('month', date)::DATE AS sale_month,
           unnest(['month_type', 'month', 'type', 'total']) AS level
    FROM transaction_lines JOIN product_nomenclature ON product_id = prop_id
    WHERE date IS NOT NULL
)
SELECT level,
       CASE WHEN level LIKE 'month%' THEN sale_month END AS month,
       CASE WHEN level LIKE '%type' THEN product_type END AS product_type,
       count(*) AS n_lines, count(DISTINCT client_id) AS n_clients,
       coalesce(sum(prod_price * prod_qty), 0)::DOUBLE AS ventes
FROM pairs
GROUP BY 1, 2, 3
