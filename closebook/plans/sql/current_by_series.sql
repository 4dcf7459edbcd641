-- The latest version of each symbol, date and series.
SELECT *
FROM $staged_versions
QUALIFY row_number() OVER (
    PARTITION BY symbol, price_date, series
    ORDER BY ingested_at DESC, run_date DESC, run_id DESC NULLS LAST, sent_symbol DESC
) = 1
