-- Every process and period without a finished request, and whether an active one is in the way.
WITH asked AS (SELECT * REPLACE (greatest(calendar_month, 1)::SMALLINT AS calendar_month) FROM requests),
gaps AS (
  SELECT process_id, calendar_year, calendar_month, start_step_id
  FROM (SELECT process_id, min(step_id) AS start_step_id FROM ({{process_steps}}) GROUP BY 1) AS entry,
       (SELECT DISTINCT calendar_year, calendar_month FROM asked) AS period
  WHERE (process_id, calendar_year, calendar_month) NOT IN
        (SELECT (process_id, calendar_year, calendar_month) FROM asked WHERE request_status = 2)
)
SELECT process_id, calendar_year, calendar_month, start_step_id,
       count(request_status) = 0 AS accepted,
       CASE WHEN count(request_status) > 0 THEN 'duplicate_active' END AS reason
FROM gaps LEFT JOIN (SELECT * FROM asked WHERE request_status IN (0, 1)) AS active
     USING (process_id, calendar_year, calendar_month, start_step_id)
GROUP BY ALL
