WITH loads AS (
    FROM $staged_versions
    WHERE series = 'EQ'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date, ingested_at
        ORDER BY run_date DESC, run_id DESC NULLS LAST, sent_symbol DESC
    ) = 1
),
changes AS (
    FROM loads
    QUALIFY close_price IS DISTINCT FROM
        lag(close_price) OVER (PARTITION BY symbol, price_date ORDER BY ingested_at)
)
SELECT
    symbol, price_date, (row_number() OVER price)::INTEGER AS revision, close_price,
    ingested_at AS known_from, lead(ingested_at) OVER price AS known_to
FROM changes
WINDOW price AS (PARTITION BY symbol, price_date ORDER BY ingested_at)
