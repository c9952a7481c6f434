WITH revenue AS (SELECT date AS sold, sum(prod_price * prod_qty) AS amount FROM transaction_lines GROUP BY ALL),
days AS (SELECT DATE '2019-01-01' + n::INT AS date FROM range(365) numbers(n))
SELECT date,
       coalesce(sum(amount) FILTER (sold = date), 0)::DOUBLE AS ventes,
       coalesce(sum(amount) FILTER (sold > date - 7), 0)::DOUBLE AS ventes_7_days,
       coalesce(sum(amount) FILTER (year(sold) = 2019), 0)::DOUBLE AS ventes_year_to_date,
       coalesce(sum(amount) FILTER (sold = date - 364), 0)::DOUBLE AS ventes_last_year
FROM days LEFT JOIN revenue ON sold <= date
GROUP BY date
