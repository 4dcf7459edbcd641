SELECT
    symbol, price_date, close_price, ingested_at,
    lag(price_date) OVER history AS prev_date, lag(close_price) OVER history AS prev_close_price,
    (close_price - prev_close_price) / nullif(prev_close_price, 0) * 100 AS change_pct
FROM $current_prices
WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)
