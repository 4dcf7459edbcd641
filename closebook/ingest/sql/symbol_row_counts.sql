WITH counted AS (
    SELECT payload_id, count(DISTINCT (symbol, trade_date)) AS distinct_rows
    FROM $price_records
    WHERE was_requested
    GROUP BY payload_id
)
SELECT run_date, requested_symbol, outcome, rows_read, coalesce(distinct_rows, 0) AS distinct_rows
FROM $enforce_raw_schema LEFT JOIN counted USING (payload_id)
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY run_date, requested_symbol)
