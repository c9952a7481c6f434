SELECT line_no, id, title, date, journal FROM ${publications} WHERE source = 'pubmed'
