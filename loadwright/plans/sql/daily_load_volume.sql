-- Rows loaded per process and end date by finished tasks.
SELECT process_id, CAST(process_end_date AS DATE) AS load_date, count(*) AS tasks,
       CAST(sum(target_rows) AS BIGINT) AS rows_loaded
FROM ({{load_status}}) s
WHERE process_status = 'Finished' AND process_end_date IS NOT NULL
GROUP BY process_id, CAST(process_end_date AS DATE)
