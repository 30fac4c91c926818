-- One status row per run and task: the events with the lowest and highest log_id, picked while grouping.
WITH task AS (
  SELECT queue_id, process_step,
         arg_min(struct_pack(id := log_id, at := process_date, n := rows_affected, said := description), log_id) AS opening,
         arg_max(struct_pack(at := process_date, n := rows_affected, said := description, code := status_id), log_id) AS closing,
         CASE WHEN min(log_id) < max(log_id) THEN max_by(process_date, log_id) END AS ended
  FROM run_log
  GROUP BY ALL
)
SELECT requests.calendar_year, requests.calendar_month, requests.lineage_id, process_id, queue_id,
       requests.start_step_id, processes.process_name, process_step AS etl_task,
       opening.at AS process_start_date, ended AS process_end_date,
       coalesce(map {1: 'Started', 2: 'Finished', 3: 'Stopped'}[closing.code], 'Failed') AS process_status,
       opening.n AS source_rows, closing.n AS target_rows, closing.said AS description,
       requests.requested_by AS user_name, strftime(opening.at, '%d %b %Y') AS process_date,
       strftime(opening.at, '%H:%M:%S') AS process_start_time,
       strftime(ended, '%H:%M:%S') AS process_end_time, closing.said AS last_description,
       opening.said AS start_description, opening.id AS start_log_id
FROM task JOIN requests USING (queue_id) JOIN processes USING (process_id)
