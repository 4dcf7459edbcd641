SELECT
    symbol, price_date, volume, median(volume::DOUBLE) OVER recent AS median_volume,
    volume / median_volume AS volume_ratio,
    pct_delivery, avg(pct_delivery) OVER recent AS usual_pct_delivery
FROM $sound_prices
WHERE volume > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND volume >= 3 * median_volume
