SELECT
    'curated' AS layer, symbol, price_date, series, close_price, volume,
    prev_close_price, daily_return_pct, intraday_range, ingested_at
FROM $enrich_prices
UNION ALL BY NAME
SELECT 'staging' AS layer, symbol, price_date, series, close_price, volume, ingested_at
FROM $current_by_series
