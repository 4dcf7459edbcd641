SELECT symbol, price_date, high_price - low_price AS intraday_range FROM $current_prices
