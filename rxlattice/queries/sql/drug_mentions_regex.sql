-- Names of letters only are sought as text, since DuckDB compiles a pattern anew for each row.
WITH titles AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${publications}),
names AS MATERIALIZED (SELECT *, regexp_full_match(name, '[a-z]+') AS plain FROM ${dictionary})
SELECT atccode, source, line_no, id, journal
FROM titles
JOIN names ON CASE WHEN plain THEN contains(lowered, name) ELSE try(regexp_matches(lowered, name)) END
