SELECT * FROM report_lines
