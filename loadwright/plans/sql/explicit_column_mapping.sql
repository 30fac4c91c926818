-- Cost-centre rows through the explicit mapping; rows that do not fit are left out.
SELECT file_name, line_no, cost_centre_id, left(code, 6) AS centre_code, name AS centre_name,
       TRY_CAST(budget AS DECIMAL(12, 2)) AS budget_amount
FROM ({{costctr_good_rows}})
WHERE (name IS NULL OR length(name) <= 40)
  AND (budget IS NULL OR TRY_CAST(budget AS DECIMAL(12, 2)) IS NOT NULL)
