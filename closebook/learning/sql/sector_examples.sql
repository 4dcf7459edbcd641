-- The stocks for which a sector is suggested, and the part that each plays in learning.
SELECT
    symbol, sector AS known_sector,
    CASE WHEN sector IS NULL THEN 'unlabelled' WHEN md5(symbol) < '3' THEN 'test' ELSE 'train' END
        AS data_split
FROM $dim_stock_attributes
WHERE symbol IN (SELECT symbol FROM $sound_prices WHERE nth > 60)
