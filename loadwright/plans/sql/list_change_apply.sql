-- Outcome of each pending list change against the exported item ids.
WITH ids AS (
  SELECT DISTINCT list_name, TRY_CAST(item['ows_ID'] AS BIGINT) AS item_id
  FROM ({{list_items_once}}) li WHERE TRY_CAST(item['ows_ID'] AS BIGINT) IS NOT NULL
), top AS (SELECT list_name, max(item_id) AS max_id FROM ids GROUP BY 1),
c AS (
  SELECT c.*, i.item_id IS NOT NULL AS known, t.max_id
  FROM list_changes c
  LEFT JOIN ids i ON i.list_name = c.list_name AND i.item_id = c.item_id
  LEFT JOIN top t ON t.list_name = c.list_name
), o AS (
  SELECT change_id, list_name, item_id, max_id,
         CASE WHEN command = 'New' OR (command = 'Update' AND item_id IS NULL) THEN 'inserted'
              WHEN command = 'Update' AND known THEN 'updated'
              WHEN command = 'Delete' AND item_id IS NULL THEN 'skipped'
              WHEN command = 'Delete' AND known THEN 'deleted'
              WHEN command IN ('Update', 'Delete') THEN 'unknown_id' END AS outcome
  FROM c
)
SELECT change_id, list_name, item_id, outcome,
       CASE WHEN outcome = 'inserted' THEN coalesce(max_id, 0) + change_id END AS new_item_id
FROM o
