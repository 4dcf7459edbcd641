WITH fields AS (
    SELECT
        run_date, records,
        unnest(map_entries(json_transform(entry, '"MAP(VARCHAR, VARCHAR)"'))) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY run_date) AS records FROM $price_records)
)
SELECT
    run_date, field.key AS record_key, count(*) AS records_with_key,
    count(*) FILTER (coalesce(field.value, '') IN ('', '-')) AS blank_values,
    count(*) / records AS coverage,
    record_key IN (
        'CH_SYMBOL', 'symbol', 'CH_SERIES', 'series', 'CH_TIMESTAMP', 'mTIMESTAMP',
        'CH_OPENING_PRICE', 'CH_TRADE_HIGH_PRICE', 'CH_TRADE_LOW_PRICE',
        'CH_PREVIOUS_CLS_PRICE', 'CH_LAST_TRADED_PRICE', 'CH_CLOSING_PRICE', 'VWAP',
        'CH_52WEEK_HIGH_PRICE', 'CH_52WEEK_LOW_PRICE', 'CH_TOT_TRADED_QTY', 'CH_TOT_TRADED_VAL',
        'CH_TOTAL_TRADES', 'COP_DELIV_QTY', 'COP_DELIV_PERC'
    ) AS is_known,
    min(run_date) OVER (PARTITION BY record_key) AS first_seen
FROM fields
GROUP BY run_date, record_key, records
