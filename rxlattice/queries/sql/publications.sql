SELECT * FROM ${checked_publications} WHERE complete
