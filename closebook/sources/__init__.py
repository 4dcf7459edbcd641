"""Input table readers and Parquet tables that can recover from interrupted writes."""
