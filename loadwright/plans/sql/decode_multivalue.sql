-- Ids and values of every non-blank MultiChoice, Lookup or User attribute.
WITH a AS (
  SELECT i.list_name, TRY_CAST(i.item['ows_ID'] AS BIGINT) AS item_id,
         substr(e.key, 5) AS field, e.value AS v
  FROM (SELECT list_name, item, unnest(map_entries(item)) AS e FROM ({{list_items_once}}) li) i
  WHERE starts_with(e.key, 'ows_') AND e.value <> ''
), f AS (SELECT DISTINCT list_name, name AS field, type FROM list_fields
         WHERE type IN ('MultiChoice', 'Lookup', 'User')),
t AS (
  SELECT a.*, f.type,
         string_split(regexp_replace(regexp_replace(v, '^;#', ''), ';#$', ''), ';#') AS tok
  FROM a JOIN f USING (list_name, field)
)
SELECT list_name, item_id, field,
       CASE WHEN type = 'MultiChoice' THEN NULL
            WHEN len(tok) < 2 THEN [v]
            ELSE list_filter(tok, lambda x, i: i % 2 = 1) END AS ids,
       CASE WHEN type = 'MultiChoice' THEN tok
            WHEN len(tok) < 2 THEN [v]
            ELSE list_filter(tok, lambda x, i: i % 2 = 0) END AS vals
FROM t
