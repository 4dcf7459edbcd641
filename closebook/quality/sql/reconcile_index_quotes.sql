WITH findings AS (
    SELECT
        quote.run_date, index_name,
        CASE
            WHEN last_price IS NULL OR quote_date IS NULL THEN 'unusable'
            WHEN close_price IS NULL THEN 'unpriced'
            WHEN abs(last_price - close_price) <= 0.005 THEN 'agreeing'
            ELSE 'differing'
        END AS finding
    FROM $index_quotes AS quote
    LEFT JOIN $current_prices AS price
        ON price.symbol = upper(trim(quote.symbol, ' ')) AND price_date = quote_date
)
SELECT
    run_date, index_name, count(*) AS quotes,
    count(*) FILTER (finding = 'unusable') AS unusable,
    count(*) FILTER (finding = 'unpriced') AS unpriced,
    count(*) FILTER (finding = 'agreeing') AS agreeing,
    count(*) FILTER (finding = 'differing') AS differing
FROM findings
GROUP BY ALL
