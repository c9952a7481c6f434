SELECT source, line_no, raw_date, date FROM ${checked_publications}
