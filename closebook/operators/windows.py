"""Operators on daily time series, which have at most one row per key and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    unix_date,
    when,
)


def compute_trailing_extremes(
    df: DataFrame, key: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Compute the ``count``, ``high`` and ``low`` of the values in the ``days`` before each row.

    Spark recomputes a sliding frame for every row, which takes hundreds of steps for a year. With
    dates split into blocks of ``days``, a frame is a suffix of one block plus a prefix of the next,
    and both are running aggregates (van Herk, 1992). The cost is independent of the window length.
    """
    epoch_day = unix_date(date_col)
    carried = col("_carried")
    exploded = df.select(
        key, date_col, value_col, explode(lit([0, 1])).alias("_carried")
    ).withColumns(
        {"_block": floor(epoch_day / days) + carried, "_offset": pmod(epoch_day, days)}
    )
    block_window = Window.partitionBy(key, "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = block_window.orderBy("_offset", "_carried")
    suffix = block_window.orderBy(desc("_offset"), desc("_carried"))
    block_value = when(carried == 0, col(value_col))
    prev_block_value = when(carried == 1, col(value_col))
    aggregates = {
        "count": count(block_value).over(prefix) + count(prev_block_value).over(suffix),
        "high": greatest(
            F.max(block_value).over(prefix), F.max(prev_block_value).over(suffix)
        ),
        "low": least(
            F.min(block_value).over(prefix), F.min(prev_block_value).over(suffix)
        ),
    }
    return (
        exploded.withColumns(aggregates)
        .filter(carried == 0)
        .select(key, date_col, value_col, *aggregates)
    )


def collect_sorted_arrays(
    df: DataFrame, key: str, date_col: str, *value_cols: str
) -> DataFrame:
    """Return one row per key, with its dates and values as arrays sorted by date.

    Array length is bounded by the date range: forty years is about 10,000 trading days.
    """
    series = sort_array(collect_list(struct(date_col, *value_cols)))
    by_key = df.select(key, date_col, *value_cols).repartition(key).groupBy(key)
    collected = by_key.agg(series.alias("_all"))
    return collected.select(
        key, *(col("_all")[name].alias(name) for name in (date_col, *value_cols))
    )
