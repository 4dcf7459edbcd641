-- The text of the requested records. Engines spell an unquoted number differently, such as 7.5E7.
SELECT
    run_date, requested_symbol, pos,
    entry ->> 'CH_SYMBOL' AS CH_SYMBOL,
    entry ->> 'symbol' AS symbol,
    entry ->> 'CH_SERIES' AS CH_SERIES,
    entry ->> 'series' AS series,
    entry ->> 'CH_TIMESTAMP' AS CH_TIMESTAMP,
    entry ->> 'mTIMESTAMP' AS mTIMESTAMP,
    entry ->> 'CH_OPENING_PRICE' AS CH_OPENING_PRICE,
    entry ->> 'CH_TRADE_HIGH_PRICE' AS CH_TRADE_HIGH_PRICE,
    entry ->> 'CH_TRADE_LOW_PRICE' AS CH_TRADE_LOW_PRICE,
    entry ->> 'CH_PREVIOUS_CLS_PRICE' AS CH_PREVIOUS_CLS_PRICE,
    entry ->> 'CH_LAST_TRADED_PRICE' AS CH_LAST_TRADED_PRICE,
    entry ->> 'CH_CLOSING_PRICE' AS CH_CLOSING_PRICE,
    entry ->> 'VWAP' AS VWAP,
    entry ->> 'CH_52WEEK_HIGH_PRICE' AS CH_52WEEK_HIGH_PRICE,
    entry ->> 'CH_52WEEK_LOW_PRICE' AS CH_52WEEK_LOW_PRICE,
    entry ->> 'CH_TOT_TRADED_QTY' AS CH_TOT_TRADED_QTY,
    entry ->> 'CH_TOT_TRADED_VAL' AS CH_TOT_TRADED_VAL,
    entry ->> 'CH_TOTAL_TRADES' AS CH_TOTAL_TRADES,
    entry ->> 'COP_DELIV_QTY' AS COP_DELIV_QTY,
    entry ->> 'COP_DELIV_PERC' AS COP_DELIV_PERC
FROM $price_records SEMI JOIN $listed_batches USING (payload_id)
WHERE was_requested
