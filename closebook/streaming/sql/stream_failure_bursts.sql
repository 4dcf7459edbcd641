WITH trouble AS (
    SELECT
        line ->> 'logger' AS logger, line ->> 'level' AS level, ts,
        ts > lag(ts) OVER (PARTITION BY logger ORDER BY ts) + INTERVAL 300 SECONDS AS after_lull
    FROM $log_events
    WHERE level IN ('WARNING', 'ERROR') AND logger IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY logger ORDER BY ts) AS incident
    FROM trouble
)
SELECT
    logger, min(ts) AS first_at, max(ts) AS last_at,
    count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level = 'ERROR') AS errors
FROM numbered
GROUP BY logger, incident
