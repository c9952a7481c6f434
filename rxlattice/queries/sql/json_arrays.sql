-- DuckDB accepts trailing commas, NaN and Infinity, so those are looked for outside strings.
WITH parsed AS (
    SELECT file_no, try(json_extract(text, '$[*]')) AS records
    FROM ${file_texts}
    WHERE format = 'json'
      AND try(json_type(text)) = 'ARRAY'
      AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|NaN|Inf')
)
SELECT * FROM parsed WHERE len(list_filter(records, lambda item: json_type(item) <> 'OBJECT')) = 0
