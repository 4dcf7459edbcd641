-- The distinct log lines that are JSON objects with a time that states its offset.
WITH lines AS (
    SELECT try_cast(log_line AS JSON) AS line, min(line_id) AS line_id
    FROM run_logs
    GROUP BY log_line
)
SELECT *, try_cast(line ->> 'ts' AS TIMESTAMPTZ) AS ts
FROM lines
WHERE ts IS NOT NULL AND regexp_full_match(
    line ->> 'ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
)
