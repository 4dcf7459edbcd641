SELECT
    symbol, price_date, count(*) AS occurrences, count(DISTINCT ingested_at) AS loads,
    count(DISTINCT close_price) AS distinct_closes
FROM $stage_prices
GROUP BY ALL
HAVING count(*) > 1
