SELECT source, id, count(*) AS n_rows, count(DISTINCT (title, date, journal)) AS n_versions,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ${publications}
GROUP BY source, id
HAVING n_versions > 1
