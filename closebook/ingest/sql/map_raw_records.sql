SELECT * EXCLUDE (run_date, requested_symbol, entry, was_requested) FROM $price_records
