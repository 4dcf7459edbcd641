"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge list never grows. Adjacency lists are never collected: only the minimum neighbour is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from closebook.operators.joins import skew_join
from closebook.session import checkpoint_rows


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node it is connected to.

    Isolated nodes and the smallest node of each component are omitted.
    """
    current_edges = checkpoint_rows(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpoint_rows(_small_star(_large_star(current_edges)))
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _with_min_lower_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum lower neighbour of the given endpoint, or null if it has none."""
    min_df = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return skew_join(edges, min_df, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return _with_min_lower_neighbour(edges, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = _with_min_lower_neighbour(edges, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    is_unresolved = (F.max("points_down") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
