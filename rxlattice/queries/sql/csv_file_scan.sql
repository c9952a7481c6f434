WITH records AS (
    SELECT file_no, record_no, header, list_transform(
        cells, lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN cell END
    ) AS cells
    FROM ${csv_rows}
    WHERE record_no > 0
)
SELECT file_no, record_no,
       cells[list_position(header, 'id')] AS id,
       cells[list_position(header, 'title')] AS title,
       cells[list_position(header, 'date')] AS date,
       cells[list_position(header, 'journal')] AS journal
FROM records
