-- The return goes through text so that its shortest decimal form is what gets rounded.
WITH changes AS (
    SELECT
        *,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_price,
        (close_price - prev_close_price) / nullif(prev_close_price, 0) * 100 AS change
    FROM $current_prices
)
SELECT
    symbol, series, price_date,
    year(price_date)::INTEGER AS price_year, month(price_date)::INTEGER AS price_month,
    open_price, high_price, low_price, close_price, vwap, volume, delivery_volume,
    pct_delivery, no_of_trades, traded_value, prev_close_price,
    coalesce(round(try_cast(change::VARCHAR AS DECIMAL(38, 21)), 4)::VARCHAR::DOUBLE, change)
        AS daily_return_pct,
    high_price - low_price AS intraday_range, ingested_at, run_id
FROM changes
