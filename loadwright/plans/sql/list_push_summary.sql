-- Per list: pushed changes, errors, successes, and counts by outcome name.
WITH o AS ({{list_push_outcomes}}),
n AS (SELECT list_name, outcome_name, count(*) AS k FROM o GROUP BY ALL)
SELECT t.list_name, t.changes, t.errors, t.changes - t.errors AS successes, m.by_outcome
FROM (SELECT list_name, count(*) AS changes, count(*) FILTER (WHERE NOT succeeded) AS errors
      FROM o GROUP BY 1) t
JOIN (SELECT list_name, map(list(outcome_name), list(k)) AS by_outcome FROM n GROUP BY 1) m
  USING (list_name)
