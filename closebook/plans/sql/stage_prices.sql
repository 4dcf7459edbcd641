SELECT * EXCLUDE (run_date, sent_symbol, sent_series, feed_prev_close) FROM $staged_versions
