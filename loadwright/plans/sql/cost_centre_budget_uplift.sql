-- Budgets of the bound region raised by 10000; the region comes from the lowest cost centre.
WITH c AS ({{costctr_good_rows}}),
r AS (SELECT arg_min(region, (cost_centre_id, file_name, line_no)) AS v_region
      FROM c WHERE region IS NOT NULL)
SELECT file_name, line_no, region,
       CAST(CASE WHEN region = (SELECT v_region FROM r) THEN budget + 10000 ELSE budget END
            AS DECIMAL(19, 4)) AS budget,
       coalesce(region = (SELECT v_region FROM r) AND budget IS NOT NULL, false) AS updated
FROM c
