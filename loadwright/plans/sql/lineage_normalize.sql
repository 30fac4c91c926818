-- Normalised lineage GUIDs, their validity and sharing.
WITH n AS (
  SELECT queue_id,
         lower(CASE WHEN trim(lineage_id) LIKE '{%}' THEN substr(trim(lineage_id), 2,
                                                   length(trim(lineage_id)) - 2)
                    ELSE trim(lineage_id) END) AS lineage_norm
  FROM requests
)
SELECT queue_id, lineage_norm,
       regexp_full_match(lineage_norm, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
         AS valid,
       count(*) OVER (PARTITION BY lineage_norm) > 1 AS shared
FROM n
