WITH extracts AS (
    SELECT
        snapshot_at,
        row_number() OVER (ORDER BY snapshot_at) AS number,
        lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM stock_extracts)
),
listed AS $listed_stocks,
numbered AS (
    SELECT *, number - row_number() OVER (PARTITION BY symbol, company_name ORDER BY number) AS run
    FROM listed JOIN extracts USING (snapshot_at)
),
runs AS (
    SELECT
        symbol, company_name, min(snapshot_at) AS valid_from,
        last(next_at ORDER BY number) AS valid_to
    FROM numbered
    GROUP BY symbol, company_name, run
)
SELECT
    runs.symbol, runs.company_name,
    lag(runs.company_name) OVER (PARTITION BY runs.symbol ORDER BY valid_from) AS previous_name,
    valid_from, valid_to,
    CASE WHEN listed.symbol IS NOT NULL THEN 'renamed' WHEN valid_to IS NOT NULL THEN 'removed' END
        AS end_reason
FROM runs LEFT JOIN listed ON listed.symbol = runs.symbol AND listed.snapshot_at = valid_to
