SELECT DISTINCT
    run_date, symbol,
    strftime(run_date - 365, '%d-%m-%Y') AS from_date, strftime(run_date, '%d-%m-%Y') AS to_date
FROM $index_constituents
