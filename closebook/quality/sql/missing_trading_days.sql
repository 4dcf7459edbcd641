WITH present AS (SELECT DISTINCT symbol, price_date FROM $stage_prices WHERE symbol <> ''),
calendar AS (
    SELECT price_date, row_number() OVER (ORDER BY price_date) AS nth
    FROM present GROUP BY price_date
),
missed AS (
    SELECT *, nth - row_number() OVER (PARTITION BY symbol ORDER BY nth) AS gap
    FROM (SELECT symbol, min(price_date) AS listed FROM present GROUP BY symbol)
    JOIN calendar ON price_date > listed
    ANTI JOIN present USING (symbol, price_date)
)
SELECT
    symbol, min(price_date) AS gap_start, max(price_date) AS gap_end,
    count(*)::INTEGER AS missing_days, max(nth) = (SELECT count(*) FROM calendar) AS is_open
FROM missed
GROUP BY symbol, gap
