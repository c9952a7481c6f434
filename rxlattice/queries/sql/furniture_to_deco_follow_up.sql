WITH furniture_days AS (
    SELECT DISTINCT client_id, date
    FROM ${lines_of_2019}
    SEMI JOIN product_nomenclature ON product_id = prop_id AND product_type = 'MEUBLE'
    WHERE prod_qty > 0 AND client_id IS NOT NULL
),
decoration AS (
    SELECT * FROM transaction_lines
    SEMI JOIN product_nomenclature ON product_id = prop_id AND product_type = 'DECO'
)
SELECT f.client_id, f.date, count(d.date) AS n_deco_lines,
       coalesce(sum(prod_price * prod_qty), 0)::DOUBLE AS ventes_deco
FROM furniture_days f
LEFT JOIN decoration d ON d.client_id = f.client_id AND d.date BETWEEN f.date + 1 AND f.date + 30
GROUP BY ALL
