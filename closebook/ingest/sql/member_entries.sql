-- The entries of members in every index payload, retries included.
WITH payloads AS (
    SELECT *, payload_id = max(payload_id) OVER (PARTITION BY run_date, index_name) AS is_last
    FROM index_payloads
)
SELECT *, entry ->> 'symbol' AS symbol
FROM $payload_entries
WHERE json_type(entry, '$.priority') <> 'VARCHAR' AND numbers['priority'] = 0
    AND symbol IS NOT NULL
