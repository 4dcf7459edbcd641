WITH closes AS (
    SELECT
        symbol, date_trunc('month', price_date)::DATE AS month_start,
        last(close_price ORDER BY price_date) AS close_price
    FROM $sound_prices
    GROUP BY 1, 2
),
changes AS (
    SELECT later.symbol, later.month_start, later.close_price / earlier.close_price - 1 AS change
    FROM closes AS later JOIN closes AS earlier USING (symbol)
    WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start
),
ranked AS (
    SELECT
        later.month_start, earlier.change AS prior_return, later.change AS current_return,
        5 * (row_number() OVER (market ORDER BY earlier.change, symbol) - 1)
            // count(*) OVER market + 1 AS quintile
    FROM changes AS later JOIN changes AS earlier USING (symbol)
    WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start
    WINDOW market AS (PARTITION BY later.month_start)
)
SELECT
    month_start, quintile::INTEGER AS quintile, count(*) AS stocks,
    avg(prior_return) AS mean_prior_return, avg(current_return) AS mean_return
FROM ranked
GROUP BY 1, 2
