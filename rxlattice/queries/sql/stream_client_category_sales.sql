SELECT client_id, year(date)::INT AS year,
       sum(CASE product_type WHEN 'MEUBLE' THEN prod_price * prod_qty ELSE 0 END)::DOUBLE
           AS ventes_meuble,
       sum(CASE product_type WHEN 'DECO' THEN prod_price * prod_qty ELSE 0 END)::DOUBLE
           AS ventes_deco
FROM transaction_lines JOIN product_nomenclature ON product_id = prop_id
WHERE date IS NOT NULL
GROUP BY ALL
