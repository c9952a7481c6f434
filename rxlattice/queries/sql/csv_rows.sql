-- The rows of every well-formed CSV file, numbered from 0 for the header.
WITH syntax AS (SELECT '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)' AS field),
files AS (
    SELECT file_no, field, regexp_replace(text, '^\x{feff}', '') || chr(10) AS body
    FROM ${file_texts}, syntax
    WHERE format = 'csv'
),
lines AS (
    SELECT file_no, field, list_filter(
        regexp_extract_all(body, field || '(?:,' || field || ')*\n'),
        lambda line: NOT regexp_full_match(line, '[ \t]*\r?\n')
    ) AS lines
    FROM files
    WHERE regexp_full_match(body, '(?:' || field || '[,\n])*')
),
numbered AS (
    SELECT file_no, field, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM lines
),
split AS (
    SELECT file_no, record_no, list_transform(
        regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '(' || field || '),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM numbered
)
SELECT *, arg_min(cells, record_no) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY file_no)
QUALIFY max(len(cells)) OVER file = len(header)
