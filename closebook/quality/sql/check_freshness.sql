WITH checks (as_of) AS (
    VALUES (TIMESTAMPTZ '2024-03-30 12:00:00+00'), (TIMESTAMPTZ '2024-04-01 12:00:00+00'),
        (TIMESTAMPTZ '2024-04-03 12:00:00+00')
),
measured AS (SELECT as_of, (SELECT max(ingested_at) FROM raw_prices) AS newest FROM checks)
SELECT
    as_of, newest AS newest_ingested_at, (epoch_us(as_of) - epoch_us(newest)) / 1e6 AS age_seconds,
    CASE WHEN newest IS NULL OR age_seconds > 259200 THEN 'error'
        WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass'
    END AS status
FROM measured
