"""Column expressions for price calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

# Inclusive bounds for a valid closing price.
LOWEST_CLOSE = 0.01
HIGHEST_CLOSE = 1_000_000.0


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinity, null for null input."""
    return F.abs(value) < float("inf")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is null or zero."""
    return try_divide(value - base, base) * 100


def round_to_places(value: Column, places: int) -> Column:
    """Round like Spark's ``round``, skipping its string conversion where that is safe.

    Falls back to ``round`` for values that are near a tie or very large.
    """
    scaled = value * 10**places
    is_safe = (F.abs(scaled - rint(scaled)) < 0.49) & (F.abs(scaled) < 1e12)
    return when(is_safe, rint(scaled) / 10**places + 0.0).otherwise(
        F.round(value, places)
    )


def daily_return(close: Column, previous_close: Column) -> Column:
    """Compute the published daily return in percent, to four decimals with ties away from zero."""
    return round_to_places(percent_change(close, previous_close), 4)


def price_range(high: Column, low: Column) -> Column:
    """Return high minus low. The result is negative if the feed swapped the two."""
    return high - low
