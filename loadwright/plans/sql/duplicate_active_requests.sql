-- Active requests repeating an earlier active request of the same process, step and period.
WITH a AS (
  SELECT queue_id, process_id, start_step_id, calendar_year,
         CASE WHEN calendar_month = 0 THEN 1 ELSE calendar_month END AS m
  FROM requests WHERE request_status IN (0, 1)
)
SELECT x.queue_id, min(y.queue_id) AS kept_queue_id, x.process_id, x.start_step_id
FROM a x JOIN a y
  ON y.process_id = x.process_id AND y.start_step_id = x.start_step_id
 AND y.calendar_year = x.calendar_year AND y.m = x.m AND y.queue_id < x.queue_id
GROUP BY x.queue_id, x.process_id, x.start_step_id
