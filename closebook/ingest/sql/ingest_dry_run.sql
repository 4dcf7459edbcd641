SELECT DISTINCT
    run_date, symbol, payload_id, verdict NOT IN ('missing', 'unreadable') AS readable, rows_read
FROM $listed_batches
WHERE NOT was_done
