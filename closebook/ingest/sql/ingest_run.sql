SELECT * EXCLUDE (payload_id) FROM $accepted_rows SEMI JOIN $listed_batches USING (payload_id)
