-- Every good cost-centre line, typed, NULL budget and flags as 0.
SELECT * FROM ({{costctr_good_rows}})
