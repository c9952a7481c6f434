WITH RECURSIVE records AS MATERIALIZED ${publications},
links AS MATERIALIZED (
    SELECT source, a.line_no AS a, b.line_no AS b FROM records a JOIN records b USING (source, id)
    UNION
    SELECT a.source, a.line_no, b.line_no
    FROM records a
    JOIN records b ON a.source = b.source AND a.date = b.date AND lower(a.title) = lower(b.title)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.source, reached.a, links.b
    FROM reached JOIN links ON reached.source = links.source AND reached.b = links.a
)
SELECT source, a AS line_no, min(b) AS group_line_no, count(*) AS group_size FROM reached GROUP BY ALL
