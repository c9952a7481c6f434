WITH records AS (
    SELECT file_no, record_no, list_transform(
        json_extract_string(record, ['id', 'title', 'date', 'journal']),
        lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN cell END
    ) AS cells
    FROM ${json_records}
)
SELECT file_no, record_no, cells[1] AS id, cells[2] AS title, cells[3] AS date, cells[4] AS journal
FROM records
