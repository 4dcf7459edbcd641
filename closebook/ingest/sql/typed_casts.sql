SELECT * EXCLUDE (symbol, series, ingested_at, run_id) FROM $map_raw_records
