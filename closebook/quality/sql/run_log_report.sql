WITH events AS (
    SELECT
        ts, line_id, line ->> 'run_id' AS run_id, line ->> 'status' AS reported,
        CASE WHEN (line ->> 'symbol') IS NOT NULL
            AND json_type(line, '$.rows_written') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(line ->> 'rows_written' AS BIGINT)
        END AS stored_rows
    FROM $log_events
)
SELECT
    run_id, min(ts) AS started_at, max(ts) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    count(stored_rows) AS batches, coalesce(sum(stored_rows), 0)::BIGINT AS rows_written,
    coalesce(last(reported ORDER BY ts, line_id) FILTER (reported IS NOT NULL), 'unfinished')
        AS status
FROM events
WHERE run_id IS NOT NULL
GROUP BY run_id
