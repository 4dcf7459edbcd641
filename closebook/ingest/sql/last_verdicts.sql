-- The verdict on the last payload of each batch.
SELECT * RENAME (requested_symbol AS symbol)
FROM $enforce_raw_schema
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY run_date, requested_symbol)
