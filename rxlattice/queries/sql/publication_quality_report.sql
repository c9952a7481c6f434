WITH marked AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY source, id, title, date, journal) AS repeat
    FROM ${checked_publications}
)
SELECT source, year(received_at)::INT AS received_year, count(*) AS n_rows,
       count(*) FILTER (title = '') AS n_no_title,
       count(*) FILTER (journal = '') AS n_no_journal,
       count(*) FILTER (NOT complete) AS n_dropped,
       count(*) FILTER (complete AND date IS NULL) AS n_bad_date,
       count(*) FILTER (complete AND generated) AS n_generated_id,
       count(*) FILTER (complete AND repeat) AS n_repeats
FROM marked
GROUP BY ALL
