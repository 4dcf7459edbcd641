SELECT *
FROM $enrich_prices
WHERE price_date > ALL (
    SELECT price_date FROM $staged_versions WHERE series = 'EQ' AND run_date <= DATE '2024-02-29'
)
