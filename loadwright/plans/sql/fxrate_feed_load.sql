-- Every good exchange-rate line, typed.
SELECT * FROM ({{fxrate_good_rows}})
