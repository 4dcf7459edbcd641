WITH layers (layer, kind) AS (
    VALUES ('raw', 'table'), ('staged', 'view'), ('enriched', 'view'), ('fact', 'table'),
        ('dimension', 'table')
),
contents (owner, symbol, price_date) AS (
    SELECT 'raw', symbol, trade_date FROM raw_prices
    UNION ALL SELECT 'staged', symbol, price_date FROM $stage_prices
    UNION ALL SELECT 'enriched', symbol, price_date FROM $enrich_prices
    UNION ALL SELECT 'fact', symbol, price_date FROM $fact_daily_prices
    UNION ALL SELECT 'dimension', symbol, NULL FROM $dim_stock
)
SELECT
    layer, kind, count(owner) AS row_count, count(DISTINCT symbol) AS symbols,
    min(price_date) AS first_date, max(price_date) AS last_date
FROM layers LEFT JOIN contents ON owner = layer
GROUP BY ALL
