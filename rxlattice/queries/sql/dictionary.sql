WITH codes AS (
    SELECT atccode, min(line_no) AS first_line, last(drug ORDER BY line_no) AS drug
    FROM drugs
    WHERE atccode NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    GROUP BY atccode
)
SELECT atccode, row_number() OVER (ORDER BY first_line) AS drug_position,
       CASE WHEN drug NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN lower(drug) END AS name
FROM codes
