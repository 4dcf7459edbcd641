SELECT *
FROM raw_prices
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_px IS NOT NULL
