SELECT id, title, date, journal
FROM ${clean_articles_job}
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
