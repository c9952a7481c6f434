SELECT * FROM ${csv_file_scan} UNION ALL SELECT * FROM ${json_file_scan}
