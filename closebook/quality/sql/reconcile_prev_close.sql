SELECT
    symbol, price_date,
    lag(price_date) OVER history AS prev_date, lag(close_price) OVER history AS prev_close_price,
    feed_prev_close, feed_prev_close / nullif(prev_close_price, 0) AS ratio
FROM $current_prices
WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY isfinite(feed_prev_close) AND isfinite(prev_close_price)
    AND abs(feed_prev_close - prev_close_price) > 0.005
