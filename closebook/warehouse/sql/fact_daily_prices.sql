SELECT
    md5(symbol || '-' || price_date) AS price_key, symbol, price_date, price_year, price_month,
    open_price, high_price, low_price, close_price, vwap, volume, delivery_volume,
    pct_delivery, no_of_trades, traded_value,
    daily_return_pct, intraday_range, prev_close_price, ingested_at, run_id
FROM $enrich_prices
