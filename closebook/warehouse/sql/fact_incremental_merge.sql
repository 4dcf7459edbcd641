WITH
seen_0 AS (FROM raw_prices WHERE run_date <= DATE '2024-01-31'),
fact_0 AS (WITH raw_prices AS (FROM seen_0) FROM $fact_daily_prices),
seen_1 AS (FROM raw_prices WHERE run_date <= DATE '2024-02-29'),
fact_1 AS (WITH raw_prices AS (FROM seen_1), stored AS (FROM fact_0) FROM $extended_fact),
seen_2 AS (FROM raw_prices),
fact_2 AS (WITH raw_prices AS (FROM seen_2), stored AS (FROM fact_1) FROM $extended_fact)
SELECT * FROM fact_2
