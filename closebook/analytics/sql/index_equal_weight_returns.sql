WITH members AS $index_members,
lists AS (
    SELECT
        index_name, run_date,
        lead(run_date, 1, 'infinity') OVER (PARTITION BY index_name ORDER BY run_date) AS next_run
    FROM members
    GROUP BY index_name, run_date
),
days AS (
    SELECT index_name, price_date, count(*) AS members_priced, avg(return_pct) AS return_pct
    FROM members
    JOIN lists USING (index_name, run_date)
    JOIN $sound_prices USING (symbol)
    WHERE nth > 1 AND price_date > lists.run_date AND price_date <= next_run
    GROUP BY 1, 2
)
SELECT
    *,
    100 * product(1 + return_pct / 100) OVER (PARTITION BY index_name ORDER BY price_date)
        AS index_level
FROM days
