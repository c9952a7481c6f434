SELECT source, line_no, journal, lower(title) AS lowered,
       unnest(list_distinct(regexp_extract_all(lower(title), '\pL+'))) AS word
FROM ${publications}
