-- The rows on which the probability of a large move is scored.
SELECT symbol, price_date, abs(log_return) > 0.03 AS large_move
FROM $sound_prices
WHERE nth > 21 AND price_date >= DATE '2024-01-01'
