WITH RECURSIVE listed AS $listed_stocks,
numbers AS (SELECT DISTINCT symbol, isin FROM listed WHERE isin <> ''),
reachable (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM listed
    UNION
    SELECT reachable.symbol, theirs.symbol
    FROM reachable
    JOIN numbers AS ours ON ours.symbol = reachable.other
    JOIN numbers AS theirs USING (isin)
),
members AS (SELECT symbol, min(other) AS family_id FROM reachable GROUP BY symbol),
families AS (
    SELECT
        family_id,
        count(DISTINCT symbol) AS family_symbols,
        count(DISTINCT nullif(isin, '')) AS family_isins,
        first(symbol ORDER BY snapshot_at DESC, symbol) AS current_symbol
    FROM members JOIN listed USING (symbol)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
