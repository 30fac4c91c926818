-- Step tags of each process document pulled out by pattern, with stage defaults.
WITH tags AS (
  SELECT process_id, process_name,
         unnest(regexp_extract_all(definition, '<Step\s[^>]*>')) AS tag
  FROM processes WHERE kind = 0
)
SELECT process_id, process_name,
       CAST(trim(regexp_extract(tag, '\sID="([^"]*)"', 1)) AS INTEGER) AS step_id,
       regexp_extract(tag, '\sName="([^"]*)"', 1) AS step_name,
       CAST(coalesce(nullif(regexp_extract(tag, '\sTypeID="([^"]*)"', 1), ''), '1') AS SMALLINT)
         AS type_id,
       CASE WHEN regexp_matches(tag, '\sTypeName="') THEN regexp_extract(tag, '\sTypeName="([^"]*)"', 1)
            ELSE 'Staging' END AS type_name
FROM tags
