WITH payloads AS (FROM price_payloads),
counted AS (
    SELECT
        payload_id, payloads.run_date, payloads.requested_symbol,
        count(pos) AS records_sent,
        count(*) FILTER (was_requested) AS rows_read,
        count(*) FILTER (
            was_requested AND (symbol IS NULL OR trade_date IS NULL OR close_px IS NULL)
        ) AS bad_rows,
        count(DISTINCT (symbol, trade_date)) FILTER (was_requested) AS prices
    FROM payloads LEFT JOIN $price_records USING (payload_id)
    GROUP BY ALL
)
SELECT
    payload_id, run_date, requested_symbol,
    CASE
        WHEN readable.payload_id IS NULL THEN 'unreadable'
        WHEN rows_read = 0 THEN 'empty'
        WHEN bad_rows > 0 THEN 'rejected'
        ELSE 'accepted'
    END AS outcome,
    records_sent, rows_read, bad_rows, if(outcome = 'accepted', prices, 0) AS rows_kept
FROM counted
LEFT JOIN (SELECT payload_id FROM $readable_payloads) AS readable USING (payload_id)
