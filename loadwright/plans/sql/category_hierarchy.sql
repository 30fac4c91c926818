-- Root and depth of every kept account category by walking parent links, cycles flagged.
WITH RECURSIVE v AS (
  SELECT * FROM ({{feed_line_verdicts}})
  WHERE target_table = 'stg.AccountCategory' AND reason IS NULL
), f AS (
  SELECT file_name, line_no,
         list_transform(
           string_split(array_to_string(list_transform(string_split(
             CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END, '"'),
             lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(57344)) ELSE s END), '"'),
             chr(57344)),
           lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                 ELSE x END, '')) AS fl
  FROM (SELECT file_name, line_no,
               CASE WHEN starts_with(raw_line, chr(65279)) THEN substr(raw_line, 2)
                    ELSE raw_line END AS b FROM v)
), k AS (
  SELECT CAST(trim(fl[1]) AS INTEGER) AS category_id,
         arg_min(CAST(trim(fl[4]) AS INTEGER), (file_name, line_no)) AS parent_id
  FROM f GROUP BY 1
), walk(start, cur, depth, path, cyc) AS (
  SELECT category_id, category_id, 0, [category_id], false FROM k
  UNION ALL
  SELECT w.start, p.category_id, w.depth + 1, list_append(w.path, p.category_id),
         list_contains(w.path, p.category_id)
  FROM walk w JOIN k c ON c.category_id = w.cur JOIN k p ON p.category_id = c.parent_id
  WHERE NOT w.cyc
), ends AS (
  SELECT start, bool_or(cyc) AS in_cycle, arg_max(cur, depth) AS root_id, max(depth) AS depth
  FROM walk GROUP BY start
)
SELECT k.category_id, k.parent_id,
       CASE WHEN e.in_cycle THEN NULL ELSE e.root_id END AS root_id,
       CASE WHEN e.in_cycle THEN NULL ELSE CAST(e.depth AS INTEGER) END AS depth,
       e.in_cycle
FROM k JOIN ends e ON e.start = k.category_id
