-- Good exchange-rate lines of the March 2022 files.
SELECT * FROM ({{fxrate_good_rows}}) WHERE starts_with(file_name, '/landing/fxrate/fxrate_202203')
