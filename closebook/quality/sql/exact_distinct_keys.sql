-- The true counts that the load sketches estimate.
WITH staged AS $staged_versions
SELECT
    run_date, count(*) AS staged_rows,
    count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, price_date)) AS price_keys,
    (SELECT count(DISTINCT symbol) FROM staged WHERE run_date <= run.run_date) AS symbols_so_far,
    (SELECT count(DISTINCT (symbol, price_date)) FROM staged WHERE run_date <= run.run_date)
        AS price_keys_so_far
FROM staged AS run
GROUP BY run_date
