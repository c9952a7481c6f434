SELECT atccode, journal, source, id, received_at
FROM ${mentions}
QUALIFY row_number() OVER (
    PARTITION BY atccode, journal ORDER BY received_at, source <> 'pubmed', line_no) = 1
