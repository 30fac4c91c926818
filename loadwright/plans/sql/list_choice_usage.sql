-- Items using each choice value of Choice and MultiChoice fields, and catalog membership.
WITH a AS (
  SELECT i.list_name, i.item['ows_ID'] AS item_id, substr(e.key, 5) AS field, e.value AS v
  FROM (SELECT list_name, item, unnest(map_entries(item)) AS e FROM ({{list_items_once}}) li
        WHERE item['ows_ContentType'] IS DISTINCT FROM 'Folder') i
  WHERE starts_with(e.key, 'ows_') AND e.value <> ''
), f AS (
  SELECT list_name, name AS field, any_value(type) AS type, any_value(choices) AS choices
  FROM list_fields WHERE type IN ('Choice', 'MultiChoice') GROUP BY ALL
), c AS (
  SELECT DISTINCT a.list_name, a.field, a.item_id,
         unnest(CASE WHEN f.type = 'MultiChoice'
                     THEN string_split(regexp_replace(regexp_replace(a.v, '^;#', ''), ';#$', ''), ';#')
                     ELSE [a.v] END) AS choice
  FROM a JOIN f USING (list_name, field)
)
SELECT c.list_name, c.field, c.choice, count(*) AS items,
       coalesce(list_contains(any_value(f.choices), c.choice), false) AS in_catalog
FROM c JOIN f USING (list_name, field)
WHERE c.choice <> ''
GROUP BY c.list_name, c.field, c.choice
