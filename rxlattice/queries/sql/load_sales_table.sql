SELECT date_trunc('month', date)::DATE AS month,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN client_id IS NULL THEN 'no_client'
            WHEN prop_id IS NULL THEN 'no_product'
            WHEN prod_price IS NULL OR prod_qty IS NULL THEN 'no_amount'
            WHEN prod_price < 0 THEN 'negative_price'
            ELSE 'loaded' END AS status,
       count(*) AS n_lines, sum(prod_price * prod_qty)::DOUBLE AS ventes
FROM transaction_lines
GROUP BY ALL
