WITH titles AS MATERIALIZED (SELECT *, lower(title) AS lowered FROM ${publications})
SELECT * FROM titles JOIN ${dictionary} ON contains(lowered, name)
