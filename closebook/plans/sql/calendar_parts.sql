SELECT price_date, count(*) AS prices, price_year, price_month FROM $enrich_prices GROUP BY ALL
