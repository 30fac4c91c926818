-- Status names of log events.
SELECT log_id, status_id,
       CASE status_id WHEN 0 THEN 'Queued' WHEN 1 THEN 'Started' WHEN 2 THEN 'Finished'
         WHEN 3 THEN 'Stopped' WHEN 4 THEN 'Failed' WHEN 5 THEN 'NotRunning' WHEN 6 THEN 'NA'
       END AS status_name
FROM run_log
