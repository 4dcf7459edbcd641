SELECT symbol, price_date, daily_return_pct FROM $enrich_prices
