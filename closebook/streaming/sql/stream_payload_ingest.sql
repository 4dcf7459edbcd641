SELECT payload_id, * EXCLUDE (payload_id, requested_symbol) FROM $accepted_rows
