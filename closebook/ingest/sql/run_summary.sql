WITH entries AS (
    SELECT *, was_done OR (
        verdict = 'accepted' AND pos > min(pos) OVER (PARTITION BY run_date, index_name, symbol)
    ) AS skipped
    FROM $listed_batches
)
SELECT
    run_date, index_name,
    count(pos) AS symbols_total,
    count(*) FILTER (skipped) AS symbols_skipped,
    count(*) FILTER (NOT skipped AND verdict NOT IN ('accepted', 'empty')) AS symbols_failed,
    coalesce(sum(rows_read) FILTER (NOT skipped), 0)::BIGINT AS rows_read,
    coalesce(sum(rows_kept) FILTER (NOT skipped), 0)::BIGINT AS rows_written,
    CASE WHEN symbols_total = 0 THEN 'failed' WHEN symbols_failed > 0 THEN 'partial'
        ELSE 'success'
    END AS status
FROM (SELECT DISTINCT run_date, index_name FROM index_payloads)
LEFT JOIN entries USING (run_date, index_name)
GROUP BY run_date, index_name
