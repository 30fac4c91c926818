-- Property names, declared types, rows carrying them and rows where they are NULL, per entity table.
-- A name that a row holds twice counts once; its first copy is the one that holds.
WITH held AS (
  SELECT table_name, row_number() OVER () AS entity, map_entries(props) AS entries FROM entities
), copies AS (
  SELECT table_name, entity, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM held
), named AS (
  SELECT table_name, e.key AS property, arg_min(struct_pack(v := e.value), place).v AS kept
  FROM copies GROUP BY table_name, entity, e.key
)
SELECT table_name, property, list_sort(list_distinct(list(coalesce(kept.type, 'untyped')))) AS types,
       count(*) AS entities, count(*) FILTER (WHERE kept.value IS NULL) AS null_values
FROM named GROUP BY ALL
