SELECT * FROM $fact_daily_prices
