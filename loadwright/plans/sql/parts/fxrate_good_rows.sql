-- Good exchange-rate lines typed into the stg.FxRate columns.
WITH v AS (SELECT * FROM ({{feed_line_verdicts}}) WHERE target_table = 'stg.FxRate' AND reason IS NULL),
f AS (
  SELECT file_name, line_no,
         list_transform(
           string_split(array_to_string(list_transform(string_split(
             CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END, '"'),
             lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ';', chr(57344)) ELSE s END), '"'),
             chr(57344)),
           lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                 ELSE x END, '')) AS fl
  FROM (SELECT v.file_name, v.line_no,
               CASE WHEN starts_with(v.raw_line, chr(65279)) THEN substr(v.raw_line, 2)
                    ELSE v.raw_line END AS b FROM v)
)
SELECT file_name, line_no,
       CAST(coalesce(try_strptime(trim(fl[1]), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(trim(fl[1]), '%Y-%m-%d')) AS TIMESTAMP) AS rate_date,
       fl[2] AS from_currency, fl[3] AS to_currency,
       CAST(trim(fl[4]) AS DECIMAL(19, 6)) AS rate,
       coalesce(fl[5], 'feed') AS rate_source,
       lower(CASE WHEN starts_with(trim(fl[6]), '{') AND ends_with(trim(fl[6]), '}')
                  THEN substr(trim(fl[6]), 2, length(trim(fl[6])) - 2) ELSE trim(fl[6]) END)
         AS load_batch
FROM f
