-- Errors grouped by message with quoted text and numbers replaced.
WITH told AS (
  SELECT *, CASE WHEN contains(message, 'Description:')
                 THEN substr(message, strpos(message, 'Description:') + 12) ELSE message END AS said
  FROM task_errors
)
SELECT trim(regexp_replace(regexp_replace(said, '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g'),
            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS pattern,
       count(*) AS errors, count(DISTINCT queue_id) AS runs, count(DISTINCT process_step) AS tasks,
       min(error_time) AS first_seen, max(error_time) AS last_seen
FROM told GROUP BY 1
