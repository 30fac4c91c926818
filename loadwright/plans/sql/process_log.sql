-- Load-status rows of runs whose request is for process 1010 starting at step 110.
SELECT s.* FROM ({{load_status}}) s
WHERE s.start_log_id IN (
  SELECT l.log_id FROM run_log l JOIN requests r ON r.queue_id = l.queue_id
  WHERE r.process_id = 1010 AND r.start_step_id = 110)
