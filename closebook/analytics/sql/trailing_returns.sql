WITH prices AS (SELECT symbol, price_date, close_price FROM $sound_prices)
SELECT
    price.symbol, price.price_date,
    month_ago.price_date AS base_date_30d,
    (price.close_price - month_ago.close_price) / month_ago.close_price * 100 AS change_30d_pct,
    year_ago.price_date AS base_date_365d,
    (price.close_price - year_ago.close_price) / year_ago.close_price * 100 AS change_365d_pct
FROM prices AS price
ASOF LEFT JOIN prices AS month_ago
    ON price.symbol = month_ago.symbol AND price.price_date - 30 >= month_ago.price_date
ASOF LEFT JOIN prices AS year_ago
    ON price.symbol = year_ago.symbol AND price.price_date - 365 >= year_ago.price_date
