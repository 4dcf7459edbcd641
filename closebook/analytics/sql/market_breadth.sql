SELECT
    price_date, count(*) AS stocks,
    count(*) FILTER (return_pct > 0) AS advancers,
    count(*) FILTER (return_pct < 0) AS decliners,
    count(*) FILTER (return_pct = 0) AS unchanged,
    median(return_pct) AS median_return_pct, sum(traded_value) AS traded_value,
    (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line
FROM $sound_prices
GROUP BY price_date
