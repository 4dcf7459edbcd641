WITH published AS (FROM raw_prices WHERE run_date <= DATE '2024-02-29'),
staged AS (SELECT symbol, count(*) AS staged_rows FROM $stage_prices GROUP BY symbol),
enriched AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS row_count
    FROM $enrich_prices
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)
),
fact AS (
    WITH raw_prices AS (FROM published)
    SELECT *, count(*) OVER (PARTITION BY symbol) AS row_count
    FROM $fact_daily_prices
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)
),
dimension AS (WITH raw_prices AS (FROM published) FROM $distinct_symbols)
SELECT
    symbol, staged_rows,
    coalesce(enriched.row_count, 0) AS enriched_rows, coalesce(fact.row_count, 0) AS fact_rows,
    symbol IN (FROM dimension) AS in_dimension,
    enriched.price_date AS view_date, enriched.close_price AS view_close,
    enriched.daily_return_pct AS view_return_pct,
    fact.price_date AS fact_date, fact.close_price AS fact_close
FROM staged LEFT JOIN enriched USING (symbol) LEFT JOIN fact USING (symbol)
