SELECT client_id, total::DOUBLE AS ventes, row_number() OVER best_first AS rank,
       (sum(total) OVER best_first)::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (SELECT client_id, coalesce(sum(amount), 0) AS total FROM ${lines_of_2019} GROUP BY client_id)
WHERE client_id IS NOT NULL
WINDOW best_first AS (ORDER BY total DESC, client_id)
