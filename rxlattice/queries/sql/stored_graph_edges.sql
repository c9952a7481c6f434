SELECT atccode,
       row_number() OVER (PARTITION BY atccode ORDER BY source <> 'pubmed', line_no) AS mention_no,
       source, id, title, date, journal
FROM ${mentions}
