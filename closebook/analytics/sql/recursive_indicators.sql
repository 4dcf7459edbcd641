-- Through the 14th price, gain and loss are plain sums; from the 15th they are averages.
WITH RECURSIVE prices AS MATERIALIZED (
    SELECT
        symbol, price_date, nth, close_price,
        greatest(close_price - previous, 0) AS rise, greatest(previous - close_price, 0) AS fall,
        if(nth > 15, 13, 1) AS carried, if(nth >= 15, 14, 1) AS divisor
    FROM $sound_prices
),
walk (symbol, price_date, nth, ema_12, ema_26, gain, loss) AS (
    SELECT symbol, price_date, nth, close_price, close_price, 0::DOUBLE, 0::DOUBLE
    FROM prices WHERE nth = 1
    UNION ALL
    SELECT
        prices.symbol, prices.price_date, prices.nth,
        ema_12 + (close_price - ema_12) * 2 / 13, ema_26 + (close_price - ema_26) * 2 / 27,
        (gain * carried + rise) / divisor, (loss * carried + fall) / divisor
    FROM walk JOIN prices ON prices.symbol = walk.symbol AND prices.nth = walk.nth + 1
)
SELECT
    symbol, price_date, ema_12, ema_26,
    if(nth >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
FROM walk
