-- The first finished load of a row's source that starts no earlier than the row's change.
WITH flow AS (
  SELECT DISTINCT process_id, regexp_extract(tag, '\sName="([^"]*)"', 1) AS etl_task,
         regexp_extract(tag, 'SourceName="([^"]*)"', 1) AS source_name
  FROM (SELECT process_id, unnest(regexp_extract_all(definition, '<DataFlow\s[^>]*>')) AS tag
        FROM processes WHERE kind = 0)
), loads AS (
  SELECT source_name, queue_id, etl_task, process_start_date AS taken_at, start_log_id
  FROM ({{load_status}}) JOIN flow USING (process_id, etl_task)
  WHERE process_status = 'Finished' AND process_end_date IS NOT NULL
), first_load AS (
  SELECT row_id, arg_min(struct_pack(q := l.queue_id, t := l.etl_task, s := l.taken_at),
                         struct_pack(a := l.taken_at, b := l.queue_id, c := l.start_log_id)) AS l
  FROM source_rows r JOIN loads l ON l.source_name = r.source_name AND l.taken_at >= r.changed_at
  GROUP BY row_id
)
SELECT row_id, source_name, l.q AS queue_id, l.t AS etl_task, l.s AS taken_at
FROM source_rows LEFT JOIN first_load USING (row_id)
