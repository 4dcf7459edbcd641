SELECT
    md5(symbol) AS stock_key, symbol,
    NULL::VARCHAR AS sector, NULL::VARCHAR AS industry, NULL::VARCHAR AS isin, created_at
FROM $audit_columns
