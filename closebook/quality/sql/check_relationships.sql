WITH fact AS (SELECT symbol FROM $current_prices),
dimension AS $distinct_symbols,
extracts AS (SELECT upper(trim(symbol, ' ')) AS symbol FROM stock_extracts),
ledger AS (SELECT upper(trim(symbol, ' ')) AS symbol FROM ingest_ledger),
orphans (relationship, symbol) AS (
    SELECT 'fact_to_dimension', symbol FROM fact ANTI JOIN dimension USING (symbol)
    UNION ALL SELECT 'fact_to_extracts', symbol FROM fact ANTI JOIN extracts USING (symbol)
    UNION ALL SELECT 'ledger_to_dimension', symbol FROM ledger ANTI JOIN dimension USING (symbol)
)
SELECT relationship, symbol, count(*) AS child_rows FROM orphans GROUP BY ALL
