WITH members AS (
    SELECT DISTINCT (client_id, date, received_at) AS basket, prop_id
    FROM transaction_lines
    WHERE prod_qty > 0 AND date IS NOT NULL AND client_id IS NOT NULL AND prop_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY prop_id) AS n FROM members)
SELECT a.prop_id AS product_a, b.prop_id AS product_b, count(*) AS n_baskets,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (basket)
WHERE a.prop_id < b.prop_id
GROUP BY a.prop_id, b.prop_id, a.n, b.n
HAVING n_baskets >= 3
