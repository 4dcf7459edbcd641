WITH enlarged AS (FROM raw_prices UNION ALL BY NAME FROM $ingest_run)
SELECT * FROM (WITH raw_prices AS (FROM enlarged) FROM $fact_daily_prices)
