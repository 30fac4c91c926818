-- Runs that began at a stage's entry step, numbered newest first per process, stage and year.
WITH e AS ({{stage_entry_steps}})
SELECT CAST(row_number() OVER (PARTITION BY q.start_step_id, e.type_name, q.calendar_year,
                                            q.process_id ORDER BY q.queue_id DESC) AS INTEGER)
         AS process_serial_no,
       q.process_id, e.process_name, e.type_name AS step_type_name, q.start_step_id,
       CASE q.request_status WHEN 0 THEN 'Queued' WHEN 1 THEN 'Started' WHEN 2 THEN 'Finished'
            WHEN 3 THEN 'Stopped' WHEN 4 THEN 'Failed' END AS status,
       q.calendar_year, q.calendar_month, q.requested_date, q.request_status AS status_id,
       q.queue_id
FROM requests q JOIN e ON e.process_id = q.process_id AND e.start_step_id = q.start_step_id
WHERE q.request_status BETWEEN 0 AND 4
ORDER BY q.process_id, step_type_name, q.calendar_year, process_serial_no
