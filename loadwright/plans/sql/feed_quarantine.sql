-- Every bad line of the four feed families with its reason and first failing column.
SELECT file_name, line_no, target_table, raw_line, reason, column_name
FROM ({{feed_line_verdicts}}) WHERE reason IS NOT NULL
