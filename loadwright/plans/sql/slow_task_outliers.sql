-- Finished task runs slower than three times the lower median of their task (n >= 5).
WITH d AS (
  SELECT queue_id, etl_task,
         CAST(epoch(date_trunc('second', process_end_date))
              - epoch(date_trunc('second', process_start_date)) AS BIGINT) AS duration_seconds
  FROM ({{load_status}}) s
  WHERE process_status = 'Finished' AND process_end_date IS NOT NULL
), ranked AS (
  SELECT etl_task, duration_seconds,
         row_number() OVER (PARTITION BY etl_task ORDER BY duration_seconds) AS pos,
         count(*) OVER (PARTITION BY etl_task) AS n
  FROM d
), med AS (
  SELECT etl_task, duration_seconds AS median_seconds, n AS runs FROM ranked
  WHERE pos = CAST(ceil(n / 2.0) AS BIGINT) AND n >= 5
)
SELECT d.queue_id, d.etl_task, d.duration_seconds, med.median_seconds, med.runs
FROM d JOIN med USING (etl_task)
WHERE d.duration_seconds > 3 * med.median_seconds
