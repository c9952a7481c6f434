WITH mentions AS MATERIALIZED (
    SELECT atccode, source, line_no, count(*) OVER (PARTITION BY atccode) AS n FROM ${mentions}
)
SELECT x.atccode AS a, y.atccode AS b, x.n AS n_a, y.n AS n_b, count(*) AS n_together
FROM mentions x JOIN mentions y USING (source, line_no)
WHERE x.atccode <> y.atccode
GROUP BY ALL
