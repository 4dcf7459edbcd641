-- The rows on which the volume forecast is scored.
SELECT symbol, price_date, ln(volume) AS log_volume, avg(ln(volume)) OVER recent AS baseline
FROM $sound_prices
WHERE volume > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND price_date >= DATE '2024-01-01'
