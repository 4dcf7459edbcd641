SELECT
    symbol, price_date, stddev_samp(log_return) OVER recent * sqrt(252) AS volatility,
    avg((high_price - low_price) / close_price * 100) OVER recent AS mean_range_pct
FROM $sound_prices
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS 19 PRECEDING)
QUALIFY nth > 20
