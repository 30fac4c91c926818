-- Runs by outcome per process and period (month 0 read as 1).
SELECT process_id, calendar_year,
       CAST(CASE WHEN calendar_month = 0 THEN 1 ELSE calendar_month END AS SMALLINT) AS calendar_month,
       count(*) AS runs,
       count(*) FILTER (WHERE request_status = 2) AS finished,
       count(*) FILTER (WHERE request_status = 4) AS failed,
       count(*) FILTER (WHERE request_status = 3) AS stopped,
       count(*) FILTER (WHERE request_status IN (0, 1)) AS open,
       CASE WHEN count(*) FILTER (WHERE request_status IN (2, 3, 4)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE request_status = 2)::DOUBLE
                 / count(*) FILTER (WHERE request_status IN (2, 3, 4)) END AS success_rate
FROM requests GROUP BY ALL
