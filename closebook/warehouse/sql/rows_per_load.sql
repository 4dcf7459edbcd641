-- What three bulk loads add. The number of files depends on the cluster and is left out.
SELECT
    run_date,
    count(*) FILTER (ingested_at < TIMESTAMPTZ '2024-02-29 14:00:00+00') AS rows_first,
    count(*) - rows_first AS rows_second,
    0::BIGINT AS rows_third,
    count(*) AS rows_total,
    sum(volume)::BIGINT AS volume_total
FROM raw_prices
GROUP BY run_date
