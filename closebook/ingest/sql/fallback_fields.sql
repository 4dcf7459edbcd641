SELECT
    payload_id, pos, symbol, series,
    coalesce(nullif(entry ->> 'CH_TIMESTAMP', ''), entry ->> 'mTIMESTAMP') AS trade_date
FROM $price_records
