WITH listed AS $listed_stocks,
extracts AS (
    SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM stock_extracts
    GROUP BY snapshot_at
),
earlier AS (
    SELECT listed.* REPLACE (next_at AS snapshot_at)
    FROM listed JOIN extracts USING (snapshot_at)
    WHERE next_at IS NOT NULL
)
SELECT
    symbol, snapshot_at,
    CASE WHEN earlier.symbol IS NULL THEN 'added' WHEN listed.symbol IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    listed.sector, listed.industry, listed.isin,
    earlier.sector AS old_sector, earlier.industry AS old_industry, earlier.isin AS old_isin
FROM listed FULL JOIN earlier USING (symbol, snapshot_at)
WHERE (listed.symbol, listed.sector, listed.industry, listed.isin)
    IS DISTINCT FROM (earlier.symbol, earlier.sector, earlier.industry, earlier.isin)
