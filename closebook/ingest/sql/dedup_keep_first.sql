SELECT * EXCLUDE (run_date, requested_symbol, entry, was_requested)
FROM $price_records
WHERE was_requested
QUALIFY pos = min(pos) OVER (PARTITION BY payload_id, symbol, trade_date)
    AND NOT bool_or(symbol IS NULL OR trade_date IS NULL OR close_px IS NULL)
        OVER (PARTITION BY payload_id)
