WITH bars AS (
    SELECT
        symbol, grain, date_trunc(grain, price_date)::DATE AS period_start,
        first(open_price ORDER BY price_date) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY price_date) AS close_price,
        sum(volume)::BIGINT AS volume, sum(traded_value) AS traded_value,
        count(*)::INTEGER AS trading_days
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM $sound_prices)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    (close_price - lag(close_price) OVER series) / lag(close_price) OVER series * 100 AS return_pct
FROM bars
WINDOW series AS (PARTITION BY symbol, grain ORDER BY period_start)
