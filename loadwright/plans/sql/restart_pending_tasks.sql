-- Unfinished tasks of stopped or failed runs.
WITH last AS (
  SELECT queue_id, process_step, arg_max(status_id, log_id) AS last_status_id,
         max(log_id) AS last_log_id
  FROM run_log GROUP BY queue_id, process_step
)
SELECT l.queue_id, l.process_step, r.process_id, r.start_step_id,
       CAST(l.last_status_id AS SMALLINT) AS last_status_id, l.last_log_id
FROM last l JOIN requests r ON r.queue_id = l.queue_id
WHERE r.request_status IN (3, 4) AND l.last_status_id <> 2
