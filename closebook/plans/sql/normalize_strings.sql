SELECT sent_symbol, sent_series, symbol, series, count(*) AS staged_rows
FROM $staged_versions
GROUP BY ALL
