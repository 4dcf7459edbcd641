WITH versions AS (FROM $staged_versions WHERE series = 'EQ'),
arrivals AS (SELECT symbol, price_date, min(run_date) AS first_run_date FROM versions GROUP BY ALL),
marked AS (
    SELECT *, (SELECT max(price_date) FROM versions WHERE run_date < first_run_date) AS mark_date
    FROM arrivals
)
SELECT *, (first_run_date - price_date)::INTEGER AS days_late
FROM marked
WHERE price_date <= mark_date
