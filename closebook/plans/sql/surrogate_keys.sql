WITH texts AS (
    SELECT DISTINCT
        symbol, trade_date,
        coalesce(symbol, '_dbt_utils_surrogate_key_null_') AS symbol_text,
        coalesce(trade_date::VARCHAR, '_dbt_utils_surrogate_key_null_') AS date_text
    FROM raw_prices
)
SELECT
    symbol, trade_date,
    md5(symbol_text) AS stock_key, md5(symbol_text || '-' || date_text) AS price_key
FROM texts
