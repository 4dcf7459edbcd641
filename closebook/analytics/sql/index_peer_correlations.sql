WITH members AS (
    FROM $index_members QUALIFY run_date = max(run_date) OVER (PARTITION BY index_name)
),
pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM members AS a JOIN members AS b ON a.index_name = b.index_name AND a.symbol < b.symbol
),
moves AS (SELECT symbol, price_date, log_return AS move FROM $sound_prices WHERE nth > 1)
SELECT
    symbol_a, symbol_b, count(*) AS common_days, covar_samp(a.move, b.move) AS covariance,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END
        AS correlation
FROM pairs
JOIN moves AS a ON a.symbol = symbol_a
JOIN moves AS b ON b.symbol = symbol_b AND b.price_date = a.price_date
GROUP BY 1, 2
HAVING count(*) >= 60
