SELECT *, 'raw/prices/run_date=' || run_date || '/symbol=' || symbol AS lake_path
FROM $lookback_window
ANTI JOIN (FROM $ledger_upsert WHERE is_done) USING (run_date, symbol)
