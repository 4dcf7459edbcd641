SELECT payload_id, pos, volume, no_of_trades, delivery_volume FROM $map_raw_records
