-- Prices fit for analysis, numbered within their symbol and with their returns.
SELECT
    *,
    row_number() OVER history AS nth,
    lag(close_price) OVER history AS previous,
    (close_price - previous) / previous * 100 AS return_pct,
    ln(close_price / previous) AS log_return
FROM $current_prices
WHERE symbol <> '' AND close_price BETWEEN 0.01 AND 1000000
WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
