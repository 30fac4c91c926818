-- New request status from the last event of every task of the run.
WITH last AS (
  SELECT queue_id, process_step, arg_max(status_id, log_id) AS s FROM run_log GROUP BY ALL
), v AS (
  SELECT queue_id, count(*) FILTER (WHERE s NOT IN (1, 2, 3)) AS failed,
         count(*) FILTER (WHERE s = 1) AS open
  FROM last GROUP BY queue_id
)
SELECT r.queue_id, r.request_status AS old_status,
       CAST(CASE WHEN v.queue_id IS NULL THEN r.request_status WHEN v.failed > 0 THEN 4
                 WHEN v.open > 0 THEN 1 ELSE 2 END AS SMALLINT) AS new_status,
       r.request_status <> CASE WHEN v.queue_id IS NULL THEN r.request_status WHEN v.failed > 0 THEN 4
                 WHEN v.open > 0 THEN 1 ELSE 2 END AS changed
FROM requests r LEFT JOIN v ON v.queue_id = r.queue_id
