-- Catalog fields against the attributes the exported items carry.
WITH obs AS (
  SELECT list_name, substr(e.key, 5) AS field, count(*) FILTER (WHERE e.value <> '') AS n
  FROM (SELECT list_name, unnest(map_entries(item)) AS e FROM ({{list_items_once}}) li)
  WHERE starts_with(e.key, 'ows_') GROUP BY ALL
), cat AS (SELECT DISTINCT list_name, name AS field FROM list_fields)
SELECT coalesce(c.list_name, o.list_name) AS list_name, coalesce(c.field, o.field) AS field,
       c.field IS NOT NULL AS in_catalog, o.field IS NOT NULL AS in_items,
       coalesce(o.n, 0) AS items_with_value
FROM cat c FULL OUTER JOIN obs o ON c.list_name = o.list_name AND c.field = o.field
