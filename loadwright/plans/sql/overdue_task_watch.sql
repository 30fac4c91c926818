-- Starts without any other event of the task in the 24 hours after them.
SELECT DISTINCT s.queue_id, s.process_step, s.process_date AS started_at,
       s.process_date + INTERVAL 24 HOUR AS closed_at
FROM run_log s
WHERE s.status_id = 1
  AND s.process_date + INTERVAL 24 HOUR <= (SELECT max(process_date) FROM run_log)
  AND NOT EXISTS (
    SELECT 1 FROM run_log e
    WHERE e.queue_id = s.queue_id AND e.process_step = s.process_step
      AND e.process_date BETWEEN s.process_date AND s.process_date + INTERVAL 24 HOUR
      AND (e.status_id IS DISTINCT FROM 1 OR e.process_date > s.process_date))
