-- Each listing of a member, with the state of its batch in the ledger and its last verdict.
SELECT
    run_date, index_name, pos, symbol, payload_id,
    coalesce(is_done, false) AS was_done, coalesce(outcome, 'missing') AS verdict,
    coalesce(rows_read, 0) AS rows_read, coalesce(rows_kept, 0) AS rows_kept
FROM $index_constituents
LEFT JOIN $ledger_upsert USING (run_date, symbol)
LEFT JOIN $last_verdicts USING (run_date, symbol)
