-- The last line of each symbol in each extract.
SELECT snapshot_at, upper(trim(symbol, ' ')) AS symbol, company_name, sector, industry, isin
FROM stock_extracts AS line
WHERE trim(line.symbol, ' ') <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_at, upper(trim(line.symbol, ' ')))
