WITH bars AS (
    SELECT
        symbol, price_date, run_id, volume, delivery_volume,
        if(isnan(open_price), NULL, open_price) AS open_price,
        if(isnan(high_price), NULL, high_price) AS high_price,
        if(isnan(low_price), NULL, low_price) AS low_price,
        if(isnan(close_price), NULL, close_price) AS close_price,
        if(isnan(vwap), NULL, vwap) AS vwap
    FROM $current_prices
),
rules AS (
    SELECT
        symbol, price_date, run_id,
        high_price < low_price AS high_below_low,
        open_price < low_price OR open_price > high_price AS open_outside,
        close_price < low_price OR close_price > high_price AS close_outside,
        vwap < low_price OR vwap > high_price AS vwap_outside,
        volume < 0 AS negative_volume,
        delivery_volume > volume AS delivery_above_volume
    FROM bars
)
SELECT symbol, price_date, rule_name, run_id
FROM (
    UNPIVOT rules ON COLUMNS(* EXCLUDE (symbol, price_date, run_id))
    INTO NAME rule_name VALUE is_broken
)
WHERE is_broken
