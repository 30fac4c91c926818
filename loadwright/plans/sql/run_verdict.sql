-- Highest task outcome per run; unknown codes count as 4.
WITH last AS (
  SELECT l.queue_id, l.process_step,
         CASE WHEN l.status_id IN (1, 2, 3) THEN l.status_id ELSE 4 END AS outcome
  FROM run_log l
  WHERE l.log_id = (SELECT max(x.log_id) FROM run_log x
                    WHERE x.queue_id = l.queue_id AND x.process_step = l.process_step)
)
SELECT queue_id, count(*) AS tasks, count(*) FILTER (WHERE outcome = 4) AS failed_tasks,
       count(*) FILTER (WHERE outcome = 1) AS open_tasks, CAST(max(outcome) AS SMALLINT) AS run_status
FROM last GROUP BY queue_id
