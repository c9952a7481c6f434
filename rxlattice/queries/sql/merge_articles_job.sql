SELECT 'pubmed' AS origin, line_no AS origin_no, 1::BIGINT AS record_no,
       CASE WHEN COLUMNS('^(id|title|date|journal)$') NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
            THEN COLUMNS('^(id|title|date|journal)$') END
FROM pubmed
UNION ALL
SELECT 'pubmed_files', * FROM ${file_records}
