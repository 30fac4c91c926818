-- First error per run and task, message cut as the log keeps it.
WITH f AS (
  SELECT queue_id, process_step, error_id, error_time, message,
         row_number() OVER (PARTITION BY queue_id, process_step ORDER BY error_time, error_id) AS r
  FROM task_errors
)
SELECT queue_id, process_step, error_id, error_time,
       substr(replace(CASE WHEN strpos(message, 'Description:') > 0
                           THEN substr(message, strpos(message, 'Description:'))
                           ELSE message END, '"', ''), 1, 500) AS message
FROM f WHERE r = 1
