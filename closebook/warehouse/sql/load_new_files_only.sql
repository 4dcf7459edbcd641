SELECT * FROM raw_prices WHERE ingested_at >= TIMESTAMPTZ '2024-02-29 14:00:00+00'
