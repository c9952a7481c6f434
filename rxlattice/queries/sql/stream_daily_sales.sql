SELECT date, count(*) AS n_lines, count(*) FILTER (received_at::DATE > date + 1) AS n_late_lines,
       sum(prod_price * prod_qty)::DOUBLE AS ventes
FROM transaction_lines
WHERE date IS NOT NULL
GROUP BY date
