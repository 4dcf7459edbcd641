SELECT
    symbol, price_date, close_price, (count(*) OVER past_year)::INTEGER AS window_days,
    max(close_price) OVER past_year AS prior_high, min(close_price) OVER past_year AS prior_low,
    coalesce(close_price > prior_high, false) AS is_new_high,
    coalesce(close_price < prior_low, false) AS is_new_low
FROM $sound_prices
WINDOW past_year AS (
    PARTITION BY symbol ORDER BY price_date
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
