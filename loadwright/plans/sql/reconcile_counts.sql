-- Source against target row counts per task.
SELECT queue_id, etl_task, process_status, source_rows, target_rows,
       CASE WHEN source_rows IS DISTINCT FROM target_rows THEN 'Failed' ELSE 'Success' END
         AS reconcile_status
FROM ({{load_status}}) s
