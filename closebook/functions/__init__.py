"""Native Spark column expressions for parsing, keys, dates and price measures."""
