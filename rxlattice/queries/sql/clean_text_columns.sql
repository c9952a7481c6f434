SELECT source, line_no, title, journal, complete FROM ${checked_publications}
