-- Rewriting a batch leaves no trace of its earlier payloads.
SELECT * FROM $lake_write
