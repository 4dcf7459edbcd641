-- The features by which stocks are clustered.
SELECT
    symbol, avg(abs(log_return)) AS mean_move,
    avg(ln(if(traded_value > 0 AND isfinite(traded_value), traded_value, NULL))) AS log_turnover,
    avg(pct_delivery) FILTER (pct_delivery BETWEEN 0 AND 100) AS mean_delivery
FROM $sound_prices
GROUP BY symbol
HAVING count(log_return) >= 60 AND log_turnover IS NOT NULL AND mean_delivery IS NOT NULL
