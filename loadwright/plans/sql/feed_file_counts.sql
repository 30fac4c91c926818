-- Per feed file: data lines, good and bad lines, and the verdict.
WITH v AS ({{feed_line_verdicts}}),
files AS (
  SELECT DISTINCT file_name,
         CASE split_part(file_name, '/', 3) WHEN 'journal' THEN 'stg.JournalLine'
              WHEN 'fxrate' THEN 'stg.FxRate' WHEN 'acccat' THEN 'stg.AccountCategory'
              ELSE 'stg.CostCentre' END AS target_table
  FROM landing_lines
  WHERE split_part(file_name, '/', 3) IN ('journal', 'fxrate', 'acccat', 'costctr')
)
SELECT f.file_name, f.target_table, CAST(0 AS BIGINT) AS source_rows,
       count(v.line_no) AS data_lines, count(v.line_no) FILTER (WHERE v.reason IS NULL) AS good_rows,
       count(v.line_no) FILTER (WHERE v.reason IS NOT NULL) AS bad_rows,
       CAST(CASE WHEN count(v.line_no) FILTER (WHERE v.reason IS NOT NULL) > 0 THEN 4 ELSE 2 END
            AS SMALLINT) AS status_id,
       CASE WHEN count(v.line_no) FILTER (WHERE v.reason IS NOT NULL) > 0 THEN 'Failed'
            ELSE 'Finished' END AS status_name
FROM files f LEFT JOIN v ON v.file_name = f.file_name
GROUP BY f.file_name, f.target_table
