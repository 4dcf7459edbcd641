WITH moves AS (
    SELECT symbol, log_return, avg(log_return) OVER (PARTITION BY price_date) AS market
    FROM $sound_prices
    WHERE nth > 1
)
SELECT
    symbol, count(*) AS observations,
    if(min(market) < max(market), regr_slope(log_return, market), NULL) AS beta,
    avg(log_return) - beta * avg(market) AS alpha,
    CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
        THEN corr(log_return, market) ** 2
    END AS r_squared
FROM moves
GROUP BY symbol
HAVING count(*) >= 60
