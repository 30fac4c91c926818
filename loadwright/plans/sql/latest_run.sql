-- Load-status rows of the highest queue_id present in the log, in start order.
SELECT s.* FROM ({{load_status}}) s
WHERE s.queue_id = (SELECT max(queue_id) FROM run_log)
ORDER BY s.start_log_id
