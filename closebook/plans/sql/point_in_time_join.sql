WITH prices AS (
    SELECT *, (price_date || ' 13:30:00+00')::TIMESTAMPTZ AS due_at FROM $current_prices
)
SELECT prices.symbol, price_date, close_price, sector, industry, isin, valid_from
FROM prices
LEFT JOIN $stock_versions AS versions
    ON prices.symbol = versions.symbol
    AND valid_from <= due_at AND due_at < coalesce(valid_to, 'infinity')
