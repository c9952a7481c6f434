SELECT source, line_no, id, generated FROM ${publications}
