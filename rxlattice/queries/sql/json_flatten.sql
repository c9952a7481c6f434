WITH RECURSIVE nodes AS (
    SELECT file_no, record_no, NULL::VARCHAR AS name, record AS node FROM ${json_records}
    UNION ALL
    SELECT file_no, record_no, concat_ws('.', name, member.key), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT file_no, record_no, name AS column_name, node ->> '$' AS value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
