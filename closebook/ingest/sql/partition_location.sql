SELECT DISTINCT run_date, symbol, 'raw/prices/run_date=' || run_date AS lake_path
FROM $index_constituents
