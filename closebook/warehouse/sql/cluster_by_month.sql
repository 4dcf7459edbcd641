SELECT
    price_year, price_month, count(*) AS row_count,
    min(price_date) AS first_date, max(price_date) AS last_date
FROM $fact_daily_prices
GROUP BY ALL
