WITH lines AS (SELECT 0 AS release, * FROM drugs UNION ALL SELECT 1, * FROM drug_updates),
released AS MATERIALIZED (
    SELECT atccode, last(drug ORDER BY release, line_no) AS latest, lower(latest) AS name
    FROM lines
    WHERE atccode NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    GROUP BY atccode
    HAVING latest NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
),
titles AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${publications}),
either AS (
    SELECT atccode, source, line_no, id, 'removed' AS change FROM ${mentions}
    UNION ALL
    SELECT atccode, source, line_no, id, 'added' FROM titles JOIN released ON contains(lowered, name)
)
SELECT * FROM either QUALIFY count(*) OVER (PARTITION BY atccode, source, line_no) = 1
