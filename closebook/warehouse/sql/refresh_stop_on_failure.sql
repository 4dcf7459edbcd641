WITH lake AS $ingest_run,
members AS $index_constituents,
first_day AS (FROM lake WHERE run_date = DATE '2024-04-01'),
both_days AS (FROM lake WHERE run_date IN (DATE '2024-04-01', DATE '2024-04-02')),
first_fact AS (WITH raw_prices AS (FROM first_day) FROM $fact_daily_prices),
runs AS (
    WITH raw_prices AS (FROM first_day), stored AS (FROM first_fact)
    SELECT unnest([1, 2]) AS run_no, * FROM $warehouse_sizes
    UNION ALL
    (WITH raw_prices AS (FROM both_days) SELECT 3, * FROM $warehouse_sizes)
),
judged AS (
    SELECT
        *,
        if(run_no = 1, DATE '2024-04-01', DATE '2024-04-02') AS day,
        run_no <> 2 AND day IN (SELECT run_date FROM members) AS ingested
    FROM runs
),
stored AS (
    SELECT
        run_no, day AS run_date,
        CASE WHEN NOT ingested THEN 1 WHEN NOT passes THEN 4 ELSE 6 END AS failed_stage,
        [
            if(run_no = 1, raw_rows, max(raw_rows) OVER ()),
            raw_rows,
            fact_rows,
            20 * count(*) FILTER (ingested) OVER (ORDER BY run_no),
            max(if(ingested AND passes, symbols, 0)) OVER (ORDER BY run_no)
        ] AS sizes
    FROM judged
)
SELECT
    run_no, run_date, ['ingest', 'load', 'models', 'checks', 'snapshot'][number] AS stage,
    ['success', 'failed', 'skipped'][2 + sign(number - failed_stage)] AS status,
    sizes[number] AS rows_after
FROM stored, generate_series(1, 5) AS stages (number)
