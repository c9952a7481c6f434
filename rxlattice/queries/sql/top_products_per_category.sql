SELECT product_type,
       (row_number() OVER (PARTITION BY product_type ORDER BY total DESC, product_id))::INT AS rank,
       product_id, total::DOUBLE AS ventes
FROM (SELECT prop_id, coalesce(sum(amount), 0) AS total FROM ${lines_of_2019} GROUP BY prop_id)
JOIN (SELECT DISTINCT * FROM product_nomenclature) ON product_id = prop_id
WHERE product_type IS NOT NULL
QUALIFY rank <= 10
