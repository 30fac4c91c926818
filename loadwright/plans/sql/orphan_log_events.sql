-- Events whose run has no request, or whose request names an unknown process.
SELECT l.log_id, l.queue_id,
       CASE WHEN r.queue_id IS NULL THEN 'no_request' ELSE 'no_process' END AS reason
FROM run_log l LEFT JOIN requests r ON r.queue_id = l.queue_id
WHERE r.queue_id IS NULL OR r.process_id NOT IN (SELECT process_id FROM processes)
