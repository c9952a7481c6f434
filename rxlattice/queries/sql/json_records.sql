SELECT file_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM ${json_arrays}
