SELECT a AS atccode_a, b AS atccode_b, n_together,
       n_together * (SELECT count(*) FROM ${publications}) / (n_a * n_b) AS lift
FROM ${co_mention_links}
WHERE a < b
