SELECT * EXCLUDE (payload_id)
FROM $accepted_rows
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY run_date, requested_symbol)
