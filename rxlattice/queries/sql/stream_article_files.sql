SELECT origin_no AS file_no, record_no, atccode, id, title, date, journal
FROM ${merged_mentions}
WHERE origin = 'pubmed_files'
