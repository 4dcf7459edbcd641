"""Join helpers for broadcast hints and skew. Other joins rely on Spark's size statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

BROADCAST_ROW_LIMIT = 500_000


def broadcast_daily_table(df: DataFrame) -> DataFrame:
    """Broadcast a narrow table with one row per date or run (under 40,000 days per century)."""
    return broadcast(df)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return broadcast(df) if row_count <= BROADCAST_ROW_LIMIT else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and the optional condition ``also`` when ``left`` may be skewed.

    Adaptive query execution splits a skewed partition across tasks only if both sides come directly
    from a shuffle that no other operator depends on. Joining on a struct of the keys guarantees
    that. It also makes null keys match each other, so ``right`` should have no null keys.
    """
    right = right.withColumn("_keys", struct(*keys)).drop(*keys)
    keys_match = struct(*keys) == col("_keys")
    return left.join(
        right, keys_match if also is None else keys_match & also, how
    ).drop("_keys")
