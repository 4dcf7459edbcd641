SELECT
    symbol, sector, industry, isin, valid_from AS record_loaded_at,
    md5(symbol || '-' || epoch_us(valid_from)) AS scd_id, valid_from AS updated_at,
    valid_from, valid_to
FROM $stock_versions
