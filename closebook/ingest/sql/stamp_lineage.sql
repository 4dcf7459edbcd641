SELECT payload_id, pos, ingested_at, run_id FROM $map_raw_records
