SELECT run_date, symbol, seq, status, lake_path, coalesce(status = 'done', false) AS is_done
FROM ingest_ledger
QUALIFY seq = max(seq) OVER (PARTITION BY run_date, symbol)
