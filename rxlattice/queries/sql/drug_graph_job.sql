SELECT atccode, drug_position, source,
       count(line_no) OVER (PARTITION BY atccode, source ORDER BY line_no) AS position,
       id, title, date, journal
FROM ${graph_lists} LEFT JOIN ${drug_mentions} USING (atccode, source)
