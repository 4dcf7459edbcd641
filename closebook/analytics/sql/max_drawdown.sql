WITH prices AS (
    SELECT
        symbol, price_date, close_price,
        max(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS peak,
        (peak - close_price) / peak * 100 AS fall
    FROM $sound_prices
),
troughs AS (
    FROM prices QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, price_date) = 1
)
SELECT
    trough.symbol, trough.fall AS max_drawdown_pct,
    min(high.price_date) AS peak_date,
    if(trough.fall > 0, trough.price_date, NULL) AS trough_date,
    min(high.price_date) FILTER (high.price_date > trough.price_date) AS recovery_date
FROM troughs AS trough
LEFT JOIN prices AS high
    ON high.symbol = trough.symbol AND high.close_price >= trough.peak AND trough.fall > 0
GROUP BY ALL
