-- One row per exported item: rows repeating a list's item id count once.
SELECT list_name, item FROM list_items
QUALIFY row_number() OVER (PARTITION BY list_name,
                                        coalesce(item['ows_ID'], CAST(item AS VARCHAR))
                           ORDER BY CAST(item AS VARCHAR) DESC) = 1
