WITH days AS (
    SELECT
        symbol,
        unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM ingest_ledger
    GROUP BY symbol
)
SELECT
    symbol, run_date, seq IS NOT NULL AS attempted, status AS last_status,
    run_date NOT IN (SELECT run_date FROM ingest_ledger) AS whole_run_missing
FROM days LEFT JOIN $ledger_upsert USING (symbol, run_date)
WHERE isodow(run_date) <= 5 AND run_date >= DATE '2024-01-01' AND is_done IS NOT TRUE
