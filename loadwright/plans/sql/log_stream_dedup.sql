-- The log without events that repeat an earlier event in every column but log_id.
SELECT l.* FROM run_log l
WHERE NOT EXISTS (
  SELECT 1 FROM run_log e
  WHERE e.queue_id = l.queue_id AND e.process_step = l.process_step
    AND e.process_date = l.process_date AND e.status_id = l.status_id
    AND e.rows_affected = l.rows_affected AND e.description = l.description
    AND e.log_id < l.log_id)
