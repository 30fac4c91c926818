-- Changes of amount per account, each valid until the next one.
WITH latest AS (
  SELECT source_name, account, changed_at, arg_max(struct_pack(v := amount), row_id).v AS amount
  FROM source_rows WHERE account IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR amount IS DISTINCT FROM lag(amount) OVER w AS begins
  FROM latest WINDOW w AS (PARTITION BY source_name, account ORDER BY changed_at)
)
SELECT source_name, account, amount, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY source_name, account ORDER BY changed_at) AS valid_to
FROM marked WHERE begins
