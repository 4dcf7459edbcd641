WITH prices AS $sound_prices,
entries (price_date, symbol, board, metric) AS (
    SELECT price_date, symbol, 'gainers', return_pct FROM prices WHERE return_pct > 0
    UNION ALL SELECT price_date, symbol, 'losers', return_pct FROM prices WHERE return_pct < 0
    UNION ALL SELECT price_date, symbol, 'most_traded', traded_value
    FROM prices WHERE traded_value > 0 AND isfinite(traded_value)
)
SELECT price_date, board, (row_number() OVER ranking)::INTEGER AS place, symbol, metric
FROM entries
WINDOW ranking AS (
    PARTITION BY price_date, board ORDER BY if(board = 'losers', metric, -metric), symbol
)
QUALIFY place <= 10
