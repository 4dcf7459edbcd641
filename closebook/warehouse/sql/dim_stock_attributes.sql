WITH newest AS (
    FROM $listed_stocks WHERE snapshot_at = (SELECT max(snapshot_at) FROM stock_extracts)
)
SELECT
    md5(symbol) AS stock_key, symbol, sector, industry, isin,
    snapshot_at IS NOT NULL AS in_extract, created_at, updated_at, audit_run_id
FROM $audit_columns LEFT JOIN newest USING (symbol)
