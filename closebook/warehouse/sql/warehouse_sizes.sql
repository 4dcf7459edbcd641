-- The size of each model once a fact named stored is extended, and whether the checks pass.
SELECT
    (SELECT count(*) FROM raw_prices) AS raw_rows,
    (SELECT count(*) FROM $extended_fact) AS fact_rows,
    (SELECT count(*) FROM $distinct_symbols) AS symbols,
    (SELECT bool_and(snapshot_allowed) FROM $quality_gate) AS passes
