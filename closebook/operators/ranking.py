"""Exact order statistics for a few very large groups, such as all stocks on one date.

A window or ``median`` per group would process each group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from closebook.operators.joins import broadcast_if_small
from closebook.session import checkpoint_rows


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``.

    Rows are sorted globally, numbered within each partition, and offset by their group's row count
    in preceding partitions. ``order_by`` should leave no ties, since tied rows cannot be split
    across partitions, and the ``group_by`` columns must not be null.
    """
    numbered = checkpoint_rows(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_by)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = checkpoint_rows(
        numbered.groupBy(*group_by, "_slice")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *group_by,
            "_slice",
            (rows_before - col("_first_id")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        numbered.join(
            broadcast_if_small(offsets, offsets.count()), [*group_by, "_slice"]
        )
        .withColumn("position", col("_id") + col("_shift"))
        .drop("_slice", "_id", "_shift")
    )


def median_by_position(column: str) -> Column:
    """Return a median aggregate for rows that ``with_position`` has ranked by ``column``."""
    is_in_middle = F.abs(2 * col("position") + 1 - col("group_size")) <= 1
    return avg(when(is_in_middle, col(column)))
