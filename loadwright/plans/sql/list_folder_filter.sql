-- ChangeRequests items under the 2021 folder at any depth, folders left out.
WITH i AS (
  SELECT CAST(item['ows_ID'] AS BIGINT) AS item_id,
         CASE WHEN strpos(item['ows_FileRef'], '#') > 0
              THEN substr(item['ows_FileRef'], strpos(item['ows_FileRef'], '#') + 1) END AS path,
         item['ows_ContentType'] AS ct
  FROM ({{list_items_once}}) li WHERE list_name = 'ChangeRequests'
)
SELECT item_id, path,
       regexp_extract(path, '^(.*)/[^/]*$', 1) = 'sites/finance/Lists/ChangeRequests/2021' AS direct
FROM i
WHERE starts_with(path, 'sites/finance/Lists/ChangeRequests/2021/') AND ct IS DISTINCT FROM 'Folder'
