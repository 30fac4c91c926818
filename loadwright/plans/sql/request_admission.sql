-- Submissions in queue order: unknown process, duplicate of an earlier active one, or accepted.
WITH s AS (
  SELECT r.queue_id, r.process_id, r.start_step_id, r.calendar_year, r.request_status,
         CAST(CASE WHEN r.calendar_month = 0 THEN 1 ELSE r.calendar_month END AS SMALLINT) AS calendar_month,
         EXISTS (SELECT 1 FROM processes p WHERE p.process_id = r.process_id AND p.kind = 0) AS known
  FROM requests r
)
SELECT s.queue_id, s.calendar_month,
       s.known AND NOT EXISTS (
         SELECT 1 FROM s e WHERE e.known AND e.request_status IN (0, 1) AND e.queue_id < s.queue_id
           AND e.process_id = s.process_id AND e.start_step_id = s.start_step_id
           AND e.calendar_year = s.calendar_year AND e.calendar_month = s.calendar_month) AS accepted,
       CASE WHEN NOT s.known THEN 'unknown_process'
            WHEN EXISTS (
              SELECT 1 FROM s e WHERE e.known AND e.request_status IN (0, 1) AND e.queue_id < s.queue_id
                AND e.process_id = s.process_id AND e.start_step_id = s.start_step_id
                AND e.calendar_year = s.calendar_year AND e.calendar_month = s.calendar_month)
            THEN 'duplicate_active' END AS reason
FROM s
