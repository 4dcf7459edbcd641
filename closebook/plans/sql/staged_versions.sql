-- Staged rows, with the raw-only columns that rank the versions of a price.
SELECT
    upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, trade_date AS price_date,
    open_px AS open_price, high_px AS high_price, low_px AS low_price, close_px AS close_price,
    vwap, volume, delivery_volume, pct_delivery, no_of_trades, turnover AS traded_value,
    ingested_at, run_id,
    run_date, raw.symbol AS sent_symbol, raw.series AS sent_series, prev_close AS feed_prev_close
FROM $drop_missing_required AS raw
