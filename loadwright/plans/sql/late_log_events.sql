-- Events written after an event of the same run that happened later.
WITH p AS (
  SELECT log_id, queue_id, process_date,
         max(process_date) OVER (PARTITION BY queue_id ORDER BY log_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
  FROM run_log
)
SELECT log_id, queue_id, process_date, prior_max_date,
       CAST(floor(date_diff('microsecond', process_date, prior_max_date) / 1000000.0) AS BIGINT)
         AS lag_seconds
FROM p WHERE prior_max_date > process_date
