-- The rows that each accepted payload would put in the lake.
SELECT run_date, requested_symbol, kept.* EXCLUDE (pos)
FROM $dedup_keep_first AS kept
JOIN price_payloads USING (payload_id)
