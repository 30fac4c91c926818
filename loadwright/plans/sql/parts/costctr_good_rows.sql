-- Good cost-centre lines typed into the stg.CostCentre columns.
WITH v AS (SELECT * FROM ({{feed_line_verdicts}})
           WHERE target_table = 'stg.CostCentre' AND reason IS NULL),
f AS (
  SELECT file_name, line_no,
         list_transform(
           string_split(array_to_string(list_transform(string_split(
             CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END, '"'),
             lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, chr(9), chr(57344)) ELSE s END), '"'),
             chr(57344)),
           lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                 ELSE x END, '')) AS fl
  FROM (SELECT v.file_name, v.line_no,
               CASE WHEN starts_with(v.raw_line, chr(65279)) THEN substr(v.raw_line, 2)
                    ELSE v.raw_line END AS b FROM v)
)
SELECT file_name, line_no, CAST(trim(fl[1]) AS INTEGER) AS cost_centre_id, fl[2] AS code,
       fl[3] AS name, fl[4] AS region,
       coalesce(CAST(trim(fl[5]) AS DECIMAL(19, 4)), CAST(0 AS DECIMAL(19, 4))) AS budget,
       CAST(trim(fl[6]) AS SMALLINT) AS headcount,
       CAST(coalesce(CAST(trim(fl[7]) AS SMALLINT), 0) AS SMALLINT) AS flags
FROM f
