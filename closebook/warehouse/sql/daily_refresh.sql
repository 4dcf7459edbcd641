WITH lake AS $ingest_run,
seen_0 AS (FROM raw_prices),
fact_0 AS (WITH raw_prices AS (FROM seen_0) FROM $fact_daily_prices),
seen_1 AS (FROM seen_0 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-01'),
fact_1 AS (WITH raw_prices AS (FROM seen_1), stored AS (FROM fact_0) FROM $extended_fact)
SELECT * FROM fact_1
