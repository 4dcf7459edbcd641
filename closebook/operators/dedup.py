"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in every map task before the shuffle, so even a heavily
    skewed key sends at most ``n`` rows per task, like a partial aggregate. Unlike ``max_by`` over
    a struct, this also allows unused columns to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` descending with nulls last."""
    order_by = [desc_nulls_last(column) for column in version_cols]
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def earliest_per_key(
    df: DataFrame, keys: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, ordered by ``version_cols`` ascending with nulls first."""
    return top_n_per_key(df, keys, version_cols, 1, "_place").drop("_place")
