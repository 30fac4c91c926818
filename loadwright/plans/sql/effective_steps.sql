-- Steps each run covers: the start step's stage from the start step on, then its own option.
WITH st AS ({{process_steps}}),
opt AS (
  SELECT o.queue_id, upper(o.usage_type) AS usage, o.step_id
  FROM ({{request_options}}) o JOIN requests q ON q.queue_id = o.queue_id
  WHERE o.option_process_id = q.process_id
), kind AS (SELECT queue_id, max(usage) AS usage, max(step_id) AS max_listed FROM opt GROUP BY 1),
cand AS (
  SELECT q.queue_id, q.process_id, s.step_id, s.type_id
  FROM requests q
  JOIN st f ON f.process_id = q.process_id AND f.step_id = q.start_step_id
  JOIN st s ON s.process_id = q.process_id AND s.type_id = f.type_id AND s.step_id >= q.start_step_id
)
SELECT c.queue_id, c.process_id, c.step_id, c.type_id
FROM cand c LEFT JOIN kind k ON k.queue_id = c.queue_id
WHERE CASE k.usage
        WHEN 'EXCLUDE' THEN c.step_id NOT IN (SELECT step_id FROM opt o WHERE o.queue_id = c.queue_id)
        WHEN 'SPECIFIC' THEN c.step_id IN (SELECT step_id FROM opt o WHERE o.queue_id = c.queue_id)
        WHEN 'END' THEN c.step_id <= k.max_listed
        ELSE true END
