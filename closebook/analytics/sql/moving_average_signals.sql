WITH averages AS (
    SELECT
        symbol, price_date,
        if(nth >= 20, avg(close_price) OVER (series ROWS 19 PRECEDING), NULL) AS sma_20,
        if(nth >= 50, avg(close_price) OVER (series ROWS 49 PRECEDING), NULL) AS sma_50,
        sma_20 - sma_50 > 0.000001 AS is_above
    FROM $sound_prices
    WINDOW series AS (PARTITION BY symbol ORDER BY price_date)
)
SELECT
    *,
    CASE WHEN is_above <> lag(is_above) OVER (PARTITION BY symbol ORDER BY price_date)
        THEN if(is_above, 'up', 'down')
    END AS crossover
FROM averages
