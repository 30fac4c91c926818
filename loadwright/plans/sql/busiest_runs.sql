-- The twenty runs with the most events.
SELECT CAST(row_number() OVER (ORDER BY events DESC, queue_id) AS INTEGER) AS rank, queue_id,
       events, tasks
FROM (SELECT queue_id, count(*) AS events, count(DISTINCT process_step) AS tasks
      FROM run_log GROUP BY queue_id)
QUALIFY rank <= 20
