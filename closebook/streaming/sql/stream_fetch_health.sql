WITH windows AS (
    SELECT
        http_status,
        time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM price_payloads
)
SELECT
    window_start, window_start + INTERVAL 15 MINUTES AS window_end, count(*) AS requests,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
    (throttled + timeouts + other_errors) / requests AS failure_rate
FROM windows
GROUP BY window_start
