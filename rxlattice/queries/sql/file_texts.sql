SELECT file_no, file_key, lower(file_format) AS format, content, try(decode(content)) AS text
FROM pubmed_files
