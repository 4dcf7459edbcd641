-- A relation named stored after one incremental run.
SELECT * FROM stored
UNION ALL
SELECT * FROM $fact_daily_prices
WHERE price_date > (SELECT coalesce(max(price_date), '-infinity') FROM stored)
