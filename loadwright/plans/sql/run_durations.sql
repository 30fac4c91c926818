-- Per run: task count, failures, first start, last end, summed and wall-clock seconds.
WITH s AS ({{load_status}}),
d AS (
  SELECT *, CAST(epoch(date_trunc('second', process_end_date))
                 - epoch(date_trunc('second', process_start_date)) AS BIGINT) AS secs
  FROM s
)
SELECT queue_id, process_id, count(*) AS tasks,
       count(*) FILTER (WHERE process_status = 'Failed') AS failed_tasks,
       min(process_start_date) AS run_start, max(process_end_date) AS run_end,
       CAST(sum(secs) AS BIGINT) AS busy_seconds,
       CAST(epoch(date_trunc('second', max(process_end_date)))
            - epoch(date_trunc('second', min(process_start_date))) AS BIGINT) AS wall_seconds
FROM d GROUP BY queue_id, process_id
