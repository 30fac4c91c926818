-- Log events of runs requested for March 2022.
SELECT l.* FROM run_log l
WHERE l.queue_id IN (SELECT queue_id FROM requests WHERE calendar_year = 2022 AND calendar_month = 3)
