WITH classified AS (
    SELECT
        symbol, date_trunc('month', price_date)::DATE AS month_start, traded_value, log_return,
        coalesce(sector, 'Unclassified') AS sector, coalesce(industry, 'Unclassified') AS industry
    FROM $sound_prices JOIN $point_in_time_join USING (symbol, price_date)
)
SELECT
    month_start,
    CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
        AS grain,
    sector, industry, count(DISTINCT symbol) AS stocks, count(*) AS price_rows,
    sum(traded_value) AS traded_value, avg(log_return) AS mean_return
FROM classified
GROUP BY month_start, ROLLUP (sector, industry)
