-- A version lasts from one change of its symbol until the next.
SELECT
    symbol, sector, industry, isin, snapshot_at AS valid_from,
    lead(snapshot_at) OVER (PARTITION BY symbol ORDER BY snapshot_at) AS valid_to
FROM $stream_stock_changes
QUALIFY change_type <> 'removed'
