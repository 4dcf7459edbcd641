SELECT
    series, count(*) AS failures, count(DISTINCT symbol) AS symbols,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM $staged_versions
WHERE series NOT IN ('EQ', 'BE', 'SM')
GROUP BY series
