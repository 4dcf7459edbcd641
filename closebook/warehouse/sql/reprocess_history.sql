WITH compared AS (
    SELECT
        symbol, price_date,
        if(old.price_key IS NULL, 'missing', 'changed') AS difference,
        concat_ws(
            ',',
            if(old.close_price IS DISTINCT FROM new.close_price, 'close_price', NULL),
            if(old.daily_return_pct IS DISTINCT FROM new.daily_return_pct, 'daily_return_pct', NULL),
            if(old.delivery_volume IS DISTINCT FROM new.delivery_volume, 'delivery_volume', NULL),
            if(old.high_price IS DISTINCT FROM new.high_price, 'high_price', NULL),
            if(old.ingested_at IS DISTINCT FROM new.ingested_at, 'ingested_at', NULL),
            if(old.intraday_range IS DISTINCT FROM new.intraday_range, 'intraday_range', NULL),
            if(old.low_price IS DISTINCT FROM new.low_price, 'low_price', NULL),
            if(old.no_of_trades IS DISTINCT FROM new.no_of_trades, 'no_of_trades', NULL),
            if(old.open_price IS DISTINCT FROM new.open_price, 'open_price', NULL),
            if(old.pct_delivery IS DISTINCT FROM new.pct_delivery, 'pct_delivery', NULL),
            if(old.prev_close_price IS DISTINCT FROM new.prev_close_price, 'prev_close_price', NULL),
            if(old.price_key IS DISTINCT FROM new.price_key, 'price_key', NULL),
            if(old.price_month IS DISTINCT FROM new.price_month, 'price_month', NULL),
            if(old.price_year IS DISTINCT FROM new.price_year, 'price_year', NULL),
            if(old.run_id IS DISTINCT FROM new.run_id, 'run_id', NULL),
            if(old.traded_value IS DISTINCT FROM new.traded_value, 'traded_value', NULL),
            if(old.volume IS DISTINCT FROM new.volume, 'volume', NULL),
            if(old.vwap IS DISTINCT FROM new.vwap, 'vwap', NULL)
        ) AS changed_columns,
        old.close_price AS stored_close, new.close_price AS rebuilt_close,
        old.daily_return_pct AS stored_return_pct, new.daily_return_pct AS rebuilt_return_pct
    FROM $fact_daily_prices AS new
    LEFT JOIN $fact_incremental_merge AS old USING (symbol, price_date)
)
SELECT * REPLACE (if(difference = 'changed', changed_columns, NULL) AS changed_columns)
FROM compared
WHERE changed_columns <> ''
