WITH staged AS $stage_prices, fact AS $fact_daily_prices, dimension AS $dim_stock,
null_counts AS (
    SELECT 'raw' AS layer, count(*) - count(COLUMNS('^(symbol|trade_date|close_px|run_id)$'))
    FROM raw_prices
    UNION ALL BY NAME
    SELECT 'staged' AS layer, count(*) - count(COLUMNS('^(symbol|price_date|close_price|run_id)$'))
    FROM staged
    UNION ALL BY NAME
    SELECT
        'fact' AS layer,
        count(*) - count(COLUMNS('^(price_key|symbol|price_date|close_price|run_id)$'))
    FROM fact
    UNION ALL BY NAME
    SELECT 'dimension' AS layer, count(*) - count(COLUMNS('^(stock_key|symbol)$')) FROM dimension
),
results AS (
    SELECT layer, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE layer) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'staged', 'symbol', 'not_empty', count(*) FROM staged WHERE symbol = ''
    UNION ALL
    SELECT 'staged', 'close_price', 'between', count(*)
    FROM staged WHERE close_price NOT BETWEEN 0.01 AND 1000000
    UNION ALL
    SELECT 'fact', 'price_key', 'unique', count(*)
    FROM (SELECT 1 FROM fact GROUP BY price_key HAVING count(price_key) > 1)
    UNION ALL
    SELECT 'dimension', 'stock_key', 'unique', count(*)
    FROM (SELECT 1 FROM dimension GROUP BY stock_key HAVING count(stock_key) > 1)
    UNION ALL
    SELECT 'dimension', 'symbol', 'unique', count(*)
    FROM (SELECT 1 FROM dimension GROUP BY symbol HAVING count(symbol) > 1)
)
SELECT
    *, if(failures = 0, 'pass', 'fail') AS status, max(failures) OVER () = 0 AS snapshot_allowed
FROM results
