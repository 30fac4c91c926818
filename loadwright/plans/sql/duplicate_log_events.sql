-- Events equal to an earlier event in every column but log_id.
SELECT l.log_id, k.kept_log_id, l.queue_id, l.process_step
FROM run_log l
JOIN (SELECT queue_id, process_step, process_date, status_id, rows_affected, description,
             min(log_id) AS kept_log_id
      FROM run_log GROUP BY ALL) k
  USING (queue_id, process_step, process_date, status_id, rows_affected, description)
WHERE l.log_id <> k.kept_log_id
