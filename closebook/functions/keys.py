"""Helpers for symbol normalization, surrogate keys, lake paths and audit columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    trim,
    upper,
)

# Use the same null placeholder as dbt_utils so that surrogate keys match the warehouse's.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def normalize_symbol(symbol: Column | str) -> Column:
    """Uppercase the symbol and trim spaces. Tabs and non-breaking spaces are preserved."""
    return upper(trim(symbol))


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the parts joined by '-'. Null and empty parts hash differently."""
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    strings = [
        coalesce(column.cast("string"), lit(NULL_KEY_PART)) for column in columns
    ]
    return md5(concat_ws("-", *strings))


def batch_location(prefix: str, run_date: Column, symbol: Column) -> Column:
    """Build a batch's path, partitioned by run date and then by symbol."""
    return concat(
        lit(f"{prefix}/run_date="), run_date.cast("string"), lit("/symbol="), symbol
    )


def audit_stamps(built_at: datetime, build_id: str) -> dict[str, Column]:
    """Return audit columns holding the build timestamp and run ID."""
    return {
        "created_at": lit(built_at),
        "updated_at": lit(built_at),
        "audit_run_id": lit(build_id),
    }
