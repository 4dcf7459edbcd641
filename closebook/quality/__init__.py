"""Data quality checks, pre-snapshot validation, and cross-table audits."""
