SELECT atccode, source, line_no, id, title, date, journal FROM ${mentions}
