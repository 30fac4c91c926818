-- Attempts counted by their first event; that event's successor ends the attempt if it is no start.
WITH event AS (
  SELECT min(log_id) AS log_id, queue_id, process_step, process_date, status_id, rows_affected
  FROM run_log GROUP BY queue_id, process_step, process_date, status_id, rows_affected, description
), seen AS (
  SELECT *, lag(status_id) OVER task AS status_before, lead(status_id) OVER task AS status_after,
         lead(process_date) OVER task AS date_after, lead(rows_affected) OVER task AS rows_after
  FROM event WINDOW task AS (PARTITION BY queue_id, process_step ORDER BY process_date, log_id)
), attempt AS (
  SELECT queue_id, process_step,
         row_number() OVER (PARTITION BY queue_id, process_step ORDER BY process_date, log_id)::int AS attempt_no,
         CASE WHEN status_id = 1 THEN process_date END AS started_at,
         CASE WHEN status_id <> 1 THEN process_date WHEN status_after <> 1 THEN date_after END AS ended_at,
         CASE WHEN status_id <> 1 THEN status_id WHEN status_after <> 1 THEN status_after END AS end_status_id,
         CASE WHEN status_id <> 1 THEN rows_affected WHEN status_after <> 1 THEN rows_after END AS rows_affected
  FROM seen WHERE status_id = 1 OR status_before IS NULL OR status_before <> 1
)
SELECT *, (epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)))::bigint AS duration_seconds
FROM attempt
