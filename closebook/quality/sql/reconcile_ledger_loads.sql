WITH marks AS (
    SELECT run_date, upper(trim(symbol, ' ')) AS symbol, last(status ORDER BY seq) AS last_status
    FROM ingest_ledger
    GROUP BY 1, 2
),
loads AS (
    SELECT run_date, upper(trim(symbol, ' ')) AS symbol, count(*) AS loaded
    FROM raw_prices
    GROUP BY 1, 2
)
SELECT
    run_date, symbol, if(loaded IS NULL, 'done_not_loaded', 'loaded_not_done') AS finding,
    last_status, coalesce(loaded, 0) AS raw_rows
FROM marks FULL JOIN loads USING (run_date, symbol)
WHERE symbol <> '' AND coalesce(last_status = 'done', false) <> (loaded IS NOT NULL)
