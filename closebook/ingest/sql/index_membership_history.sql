WITH members AS (
    SELECT *, dense_rank() OVER (PARTITION BY index_name ORDER BY run_date) AS nth
    FROM $index_members
),
stays AS (
    SELECT *, nth - row_number() OVER (PARTITION BY index_name, symbol ORDER BY nth) AS stay
    FROM members
),
spans AS (
    SELECT index_name, symbol, min(run_date) AS valid_from, max(nth) + 1 AS nth, count(*) AS seen
    FROM stays
    GROUP BY index_name, symbol, stay
)
SELECT index_name, symbol, valid_from, run_date AS valid_to, seen AS observations
FROM spans
LEFT JOIN (SELECT DISTINCT index_name, nth, run_date FROM members) USING (index_name, nth)
