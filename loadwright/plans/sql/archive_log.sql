-- Newest 1,000,000 events stay in the log; older ones are archived unless older than 10 years.
WITH r AS (SELECT *, row_number() OVER (ORDER BY log_id DESC) AS newest FROM run_log)
SELECT log_id, queue_id, process_step, process_date, status_id, rows_affected, description,
       CASE WHEN newest <= 1000000 THEN 'log' ELSE 'archive' END AS location,
       CASE WHEN newest > 1000000 THEN CAST(year(process_date) AS INTEGER) END AS archive_year
FROM r
WHERE newest <= 1000000 OR process_date >= TIMESTAMP '2015-01-01 00:00:00'
