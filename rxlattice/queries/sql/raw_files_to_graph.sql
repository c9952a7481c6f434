SELECT atccode, drug_position, source,
       count(origin) OVER (PARTITION BY atccode, source ORDER BY origin, origin_no, record_no)
           AS position,
       id, title, date, journal
FROM ${graph_lists} LEFT JOIN ${merged_mentions} USING (atccode, source)
