-- The daily job, run for one weekday after the other.
WITH lake AS MATERIALIZED $ingest_run,
seen_0 AS (FROM raw_prices),
fact_0 AS (WITH raw_prices AS (FROM seen_0) FROM $fact_daily_prices),
seen_1 AS (FROM seen_0 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-01'),
fact_1 AS (WITH raw_prices AS (FROM seen_1), stored AS (FROM fact_0) FROM $extended_fact),
seen_2 AS (FROM seen_1 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-02'),
fact_2 AS (WITH raw_prices AS (FROM seen_2), stored AS (FROM fact_1) FROM $extended_fact),
seen_3 AS (FROM seen_2 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-03'),
fact_3 AS (WITH raw_prices AS (FROM seen_3), stored AS (FROM fact_2) FROM $extended_fact),
seen_4 AS (FROM seen_3 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-04'),
fact_4 AS (WITH raw_prices AS (FROM seen_4), stored AS (FROM fact_3) FROM $extended_fact),
seen_5 AS (FROM seen_4 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-05'),
fact_5 AS (WITH raw_prices AS (FROM seen_5), stored AS (FROM fact_4) FROM $extended_fact),
seen_6 AS (FROM seen_5 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-08'),
fact_6 AS (WITH raw_prices AS (FROM seen_6), stored AS (FROM fact_5) FROM $extended_fact),
seen_7 AS (FROM seen_6 UNION ALL BY NAME FROM lake WHERE run_date = DATE '2024-04-09'),
fact_7 AS (WITH raw_prices AS (FROM seen_7), stored AS (FROM fact_6) FROM $extended_fact)
SELECT * FROM fact_7
