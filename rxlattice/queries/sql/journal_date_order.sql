WITH slash_dates AS (
    SELECT journal,
           try_cast(split_part(raw_date, '/', 1) AS INT) AS a,
           try_cast(split_part(raw_date, '/', 2) AS INT) AS b
    FROM ${checked_publications}
    WHERE journal <> '' AND date IS NOT NULL AND regexp_full_match(raw_date, '\d\d?/\d\d?/\d{4}')
)
SELECT journal,
       count(*) FILTER (a > 12) AS n_day_first,
       count(*) FILTER (b > 12) AS n_month_first,
       count(*) FILTER (a <= 12 AND b <= 12 AND a <> b) AS n_ambiguous,
       ['unknown', 'day_first', 'month_first', 'mixed'][
           1 + sign(n_day_first) + 2 * sign(n_month_first)] AS date_order
FROM slash_dates
GROUP BY journal
