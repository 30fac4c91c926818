-- March 2022 load status as tab-delimited lines: header first, then rows in start order.
WITH s AS (SELECT * FROM ({{load_status}}) WHERE calendar_year = 2022 AND calendar_month = 3),
f AS (
  SELECT start_log_id,
         list_transform([CAST(queue_id AS VARCHAR), etl_task, process_status,
                         CAST(source_rows AS VARCHAR), CAST(target_rows AS VARCHAR), process_date,
                         process_start_time, process_end_time, description],
                        lambda x: CASE WHEN x IS NULL THEN ''
                                       WHEN regexp_matches(x, '[\t"\r\n]')
                                       THEN '"' || replace(x, '"', '""') || '"'
                                       ELSE x END) AS fields
  FROM s
)
SELECT CAST(1 AS BIGINT) AS line_no,
       'queue_id' || chr(9) || 'etl_task' || chr(9) || 'process_status' || chr(9) ||
       'source_rows' || chr(9) || 'target_rows' || chr(9) || 'process_date' || chr(9) ||
       'process_start_time' || chr(9) || 'process_end_time' || chr(9) || 'description' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY start_log_id) + 1, array_to_string(fields, chr(9)) FROM f
ORDER BY line_no
