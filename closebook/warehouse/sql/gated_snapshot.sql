-- A refresh that sets bad rows aside always passes, and the other passes only if it sees none.
-- Each sees all that the earlier ones saw, so no version is ever closed.
WITH judged AS (
    SELECT
        upper(trim(symbol, ' ')) AS symbol, run_date,
        coalesce(
            trim(symbol, ' ') <> '' AND close_px BETWEEN 0.01 AND 1000000
                AND trade_date IS NOT NULL AND run_id IS NOT NULL,
            false
        ) AS passes
    FROM raw_prices
)
SELECT
    symbol, NULL::VARCHAR AS sector, NULL::VARCHAR AS industry, NULL::VARCHAR AS isin,
    CASE
        WHEN min(run_date) <= DATE '2024-01-31' THEN TIMESTAMPTZ '2024-01-31 13:30:00+00'
        WHEN min(run_date) <= DATE '2024-02-29'
            AND (SELECT bool_and(passes) FROM judged WHERE run_date <= DATE '2024-02-29')
            THEN TIMESTAMPTZ '2024-02-29 13:30:00+00'
        ELSE TIMESTAMPTZ '2024-04-01 13:30:00+00'
    END AS valid_from,
    NULL::TIMESTAMPTZ AS valid_to
FROM judged
WHERE passes
GROUP BY symbol
