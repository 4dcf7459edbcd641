-- What each lake folder holds, before and after compaction alike.
SELECT
    run_date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    sum(volume)::BIGINT AS volume_total
FROM raw_prices
GROUP BY run_date
