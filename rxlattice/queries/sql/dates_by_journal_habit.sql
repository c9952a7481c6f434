SELECT source, line_no, journal, raw_date, p.date AS month_first_date,
       try(make_date(year(p.date), day(p.date), month(p.date))) AS date
FROM ${checked_publications} p
JOIN ${journal_date_order} USING (journal)
WHERE n_day_first > n_month_first
  AND regexp_matches(raw_date, '\d/\d\d?/\d{4}')
  AND day(p.date) <= 12
  AND day(p.date) <> month(p.date)
