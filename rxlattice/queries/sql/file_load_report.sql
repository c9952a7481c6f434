WITH readable AS (
    SELECT file_no, max(record_no) AS n FROM ${csv_rows} GROUP BY file_no
    UNION ALL
    SELECT file_no, len(records) FROM ${json_arrays}
)
SELECT file_no, file_key,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN coalesce(format, '') NOT IN ('csv', 'json') THEN 'unknown_format'
            WHEN n IS NULL THEN 'malformed'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_records
FROM ${file_texts} LEFT JOIN readable USING (file_no)
