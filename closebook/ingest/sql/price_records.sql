-- Every price record, typed, with its batch and whether its request asked for it.
WITH payloads AS (FROM price_payloads),
dated AS (
    SELECT *, coalesce(nullif(entry ->> 'CH_TIMESTAMP', ''), entry ->> 'mTIMESTAMP') AS day
    FROM $payload_entries
)
SELECT
    payload_id, pos,
    coalesce(nullif(entry ->> 'CH_SYMBOL', ''), entry ->> 'symbol') AS symbol,
    coalesce(nullif(entry ->> 'CH_SERIES', ''), entry ->> 'series') AS series,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d|\d\d-[A-Za-z]{3}-\d{4}')
        THEN try_strptime(day, ['%Y-%m-%d', '%d-%b-%Y'])::DATE
    END AS trade_date,
    numbers['CH_OPENING_PRICE'] AS open_px,
    numbers['CH_TRADE_HIGH_PRICE'] AS high_px,
    numbers['CH_TRADE_LOW_PRICE'] AS low_px,
    numbers['CH_PREVIOUS_CLS_PRICE'] AS prev_close,
    numbers['CH_LAST_TRADED_PRICE'] AS ltp,
    numbers['CH_CLOSING_PRICE'] AS close_px,
    numbers['VWAP'] AS vwap,
    numbers['CH_52WEEK_HIGH_PRICE'] AS high_52w,
    numbers['CH_52WEEK_LOW_PRICE'] AS low_52w,
    try_cast(trunc(numbers['CH_TOT_TRADED_QTY']) AS BIGINT) AS volume,
    numbers['CH_TOT_TRADED_VAL'] AS turnover,
    try_cast(trunc(numbers['CH_TOTAL_TRADES']) AS BIGINT) AS no_of_trades,
    try_cast(trunc(numbers['COP_DELIV_QTY']) AS BIGINT) AS delivery_volume,
    numbers['COP_DELIV_PERC'] AS pct_delivery,
    fetched_at AS ingested_at, run_id, run_date, requested_symbol, entry,
    (trade_date IS NULL OR trade_date BETWEEN run_date - 365 AND run_date)
        AND (series IS NULL OR trim(series, ' ') = 'EQ') AS was_requested
FROM dated
