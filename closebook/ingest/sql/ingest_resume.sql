SELECT DISTINCT
    run_date, symbol,
    CASE
        WHEN was_done THEN 'skipped'
        WHEN verdict = 'accepted' THEN 'written'
        WHEN verdict = 'empty' THEN 'empty'
        ELSE 'failed'
    END AS outcome,
    if(outcome = 'written', rows_kept, 0) AS lake_rows,
    outcome IN ('skipped', 'written') AS is_done
FROM $listed_batches
