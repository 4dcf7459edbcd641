SELECT symbol, price_date, close_price, prev_close_price FROM $enrich_prices
