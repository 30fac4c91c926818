-- AssetRegister items (no folders) typed by the field catalog's view rules.
WITH i AS (
  SELECT item FROM ({{list_items_once}}) li
  WHERE list_name = 'AssetRegister' AND item['ows_ContentType'] IS DISTINCT FROM 'Folder'
), v AS (
  SELECT nullif(item['ows_ID'], '') AS id, nullif(item['ows_Title'], '') AS title,
         nullif(item['ows_AssetTag'], '') AS assettag, nullif(item['ows_Location'], '') AS location,
         nullif(item['ows_PurchaseDate'], '') AS purchasedate, nullif(item['ows_Value'], '') AS value,
         nullif(item['ows_InService'], '') AS inservice, nullif(item['ows_Tags'], '') AS tags,
         nullif(item['ows_Custodian'], '') AS custodian, nullif(item['ows_UnitCount'], '') AS unitcount
  FROM i
), s AS (
  SELECT *,
    string_split(regexp_replace(regexp_replace(tags, '^;#', ''), ';#$', ''), ';#') AS tag_tokens,
    string_split(regexp_replace(regexp_replace(custodian, '^;#', ''), ';#$', ''), ';#') AS cust_tokens
  FROM v
)
SELECT TRY_CAST(replace(id, ',', '') AS DOUBLE)::INTEGER AS id,
       coalesce(title, '') AS title, coalesce(assettag, '') AS assettag,
       coalesce(location, '') AS location,
       CASE WHEN regexp_full_match(purchasedate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(purchasedate AS TIMESTAMP) END AS purchasedate,
       CASE WHEN regexp_full_match(value, '[+-]?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?|[+-]?\.\d+')
            THEN TRY_CAST(replace(value, ',', '') AS DOUBLE) END AS value,
       coalesce(lower(inservice) IN ('1', 'true'), false) AS inservice,
       coalesce(array_to_string(tag_tokens, chr(10)), '') AS tags,
       CASE WHEN custodian IS NULL THEN ''
            WHEN len(cust_tokens) < 2 THEN custodian
            ELSE array_to_string(list_filter(cust_tokens, lambda x, i: i % 2 = 0), chr(10)) END
         AS custodian,
       CASE WHEN regexp_full_match(unitcount, '[+-]?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?|[+-]?\.\d+')
            THEN TRY_CAST(TRY_CAST(replace(unitcount, ',', '') AS DOUBLE) AS INTEGER) END
         AS unitcount
FROM s
