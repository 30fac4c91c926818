-- Whole-second boundaries crossed between start and end of each task.
SELECT queue_id, etl_task, process_id, process_start_date, process_end_date,
       CAST(epoch(date_trunc('second', process_end_date))
            - epoch(date_trunc('second', process_start_date)) AS BIGINT) AS duration_seconds
FROM ({{load_status}}) s
ORDER BY duration_seconds DESC NULLS LAST
