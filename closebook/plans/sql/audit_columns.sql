SELECT
    symbol, TIMESTAMPTZ '2024-04-01 13:30:00+00' AS created_at, created_at AS updated_at,
    'build-1' AS audit_run_id
FROM $distinct_symbols
