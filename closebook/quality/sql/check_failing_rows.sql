WITH raw AS (
    SELECT symbol, trade_date AS price_date, close_px AS close_price, ingested_at, run_id
    FROM raw_prices
),
staged AS (SELECT symbol, price_date, close_price, ingested_at, run_id FROM $stage_prices)
SELECT 'raw' AS layer, 'not_null' AS check_name, 'symbol' AS column_name, *
FROM raw WHERE symbol IS NULL
UNION ALL SELECT 'raw', 'not_null', 'trade_date', * FROM raw WHERE price_date IS NULL
UNION ALL SELECT 'raw', 'not_null', 'close_px', * FROM raw WHERE close_price IS NULL
UNION ALL SELECT 'raw', 'not_null', 'run_id', * FROM raw WHERE run_id IS NULL
UNION ALL SELECT 'staged', 'not_null', 'run_id', * FROM staged WHERE run_id IS NULL
UNION ALL SELECT 'staged', 'not_empty', 'symbol', * FROM staged WHERE symbol = ''
UNION ALL SELECT 'staged', 'between', 'close_price', *
FROM staged WHERE close_price NOT BETWEEN 0.01 AND 1000000
