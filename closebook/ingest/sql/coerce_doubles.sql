SELECT * EXCLUDE (trade_date, volume, no_of_trades, delivery_volume) FROM $typed_casts
