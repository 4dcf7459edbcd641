WITH earlier AS (FROM raw_prices WHERE ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
stored AS (WITH raw_prices AS (FROM earlier) FROM $fact_daily_prices)
SELECT
    restated.*,
    CASE
        WHEN stored.symbol IS NULL THEN 'inserted'
        WHEN restated IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM $fact_daily_prices AS restated
LEFT JOIN stored ON stored.price_key = restated.price_key
