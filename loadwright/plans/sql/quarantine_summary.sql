-- Bad lines per target, reason and first failing column, with files and share of data lines.
WITH v AS ({{feed_line_verdicts}}),
t AS (SELECT target_table, count(*) AS data_lines FROM v GROUP BY 1)
SELECT v.target_table, v.reason, v.column_name, count(*) AS bad_lines,
       count(DISTINCT v.file_name) AS files, count(*) / any_value(t.data_lines) AS share
FROM v JOIN t USING (target_table)
WHERE v.reason IS NOT NULL
GROUP BY v.target_table, v.reason, v.column_name
