WITH lines AS (
    SELECT *, lower(drug) AS name,
           CASE WHEN coalesce(atccode, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN 'no_code'
                WHEN line_no < max(line_no) OVER (PARTITION BY atccode) THEN 'superseded'
                WHEN coalesce(drug, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN 'no_name'
                ELSE 'active' END AS status
    FROM drugs
),
clashes AS (
    SELECT a.line_no,
           count(*) FILTER (a.name = b.name) - 1 AS n_same_name,
           count(*) FILTER (a.name <> b.name) AS n_longer_names
    FROM lines a JOIN lines b ON contains(b.name, a.name)
    WHERE a.status = 'active' AND b.status = 'active'
    GROUP BY ALL
)
SELECT line_no, atccode, drug, status, n_same_name, n_longer_names
FROM lines LEFT JOIN clashes USING (line_no)
