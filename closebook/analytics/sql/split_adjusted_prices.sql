WITH ratios AS (
    SELECT
        *, feed_prev_close / previous AS ratio,
        coalesce(ratio > 0 AND ratio < 0.7, false) AS is_split
    FROM $sound_prices
)
SELECT
    symbol, price_date, close_price, is_split,
    coalesce(product(ratio) FILTER (is_split) OVER later, 1) AS adjustment_factor,
    close_price * adjustment_factor AS adjusted_close
FROM ratios
WINDOW later AS (
    PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
