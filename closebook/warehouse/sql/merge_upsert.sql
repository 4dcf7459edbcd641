WITH earlier AS (FROM raw_prices WHERE run_date <= DATE '2024-02-29'),
later AS (FROM raw_prices WHERE run_date > DATE '2024-02-29'),
sides AS (
    (WITH raw_prices AS (FROM earlier) SELECT *, false AS is_source FROM $current_prices)
    UNION ALL
    (WITH raw_prices AS (FROM later) SELECT *, true AS is_source FROM $current_prices)
)
SELECT
    symbol, price_date,
    open_price, high_price, low_price, close_price, vwap, volume, delivery_volume,
    pct_delivery, no_of_trades, traded_value, ingested_at, run_id,
    CASE WHEN count(*) OVER price = 2 THEN 'updated' WHEN is_source THEN 'inserted' ELSE 'kept' END
        AS merge_action
FROM sides
WINDOW price AS (PARTITION BY symbol, price_date)
QUALIFY is_source = max(is_source) OVER price
