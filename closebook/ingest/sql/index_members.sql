-- The distinct members of each index on each run date that listed any.
SELECT DISTINCT index_name, run_date, upper(trim(symbol, ' ')) AS symbol FROM $index_constituents
