SELECT DISTINCT id, title, date, journal FROM ${clean_articles_job}
