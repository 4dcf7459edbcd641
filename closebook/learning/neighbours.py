"""Approximate nearest neighbour search over stock returns, avoiding an all-pairs comparison.

This is a beam search down a k-means tree (Muja and Lowe, 2014). Each stock is a member of one cell
and probes the few nearest cells. Cells that exceed the leaf size are split by k-means over all
their members until none is oversized, so a larger market adds levels rather than comparisons per
level. Every step works on blocks of bounded size. Similarities are exact, but a close neighbour
may be missed if its cell is not probed.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from closebook.analytics.vectors import (
    centre_returns,
    to_return_matrix,
    sort_by_symbol,
    build_non_constant_series,
)
from closebook.operators.dedup import top_n_per_key
from closebook.operators.joins import skew_join
from closebook.session import checkpoint_rows, create_scratch_dir

_CELL_KEY = ["scope", "cell"]
_SERIES_COLUMNS = [*_CELL_KEY, "blocks", "symbol", "days", "returns"]
_SUMS_SCHEMA = (
    "scope string, cell string, blocks long, symbol string, day int, total double"
)
_MATCHES_SCHEMA = (
    "scope string, symbol string, is_home boolean, peer string, similarity double"
)


@dataclass(frozen=True)
class SearchTreeConfig:
    """Search tree parameters, independent of market size.

    A leaf has at most ``leaf_size`` members, a split creates at most ``branches`` cells in
    ``passes`` k-means iterations, each stock searches ``probes`` cells, and a block holds about
    ``block_size`` stocks.
    """

    leaf_size: int = 128
    branches: int = 32
    passes: int = 2
    probes: int = 12
    block_size: int = 256


def find_similar_stocks(prices: DataFrame, count: int = 5) -> DataFrame:
    """Find the ``count`` nearest peers market-wide for each stock with non-constant returns."""
    return find_nearest_series(
        checkpoint_rows(build_non_constant_series(prices)), count
    ).drop("scope")


def find_similar_members(
    prices: DataFrame, members: DataFrame, count: int = 5
) -> DataFrame:
    """Find the ``count`` nearest peers per index for each member with non-constant returns."""
    scopes = members.select(col("index_name").alias("scope"), "symbol")
    neighbours = find_nearest_series(
        checkpoint_rows(build_non_constant_series(prices)), count, scopes
    )
    return neighbours.withColumnRenamed("scope", "index_name")


def find_nearest_series(
    series: DataFrame,
    count: int,
    scopes: DataFrame | None = None,
    config: SearchTreeConfig | None = None,
) -> DataFrame:
    """Return peers per ``scope`` and ``symbol``, ranked in ``place`` by descending ``similarity``.

    ``series`` must be stored or checkpointed. ``scopes`` lists the symbols to search among; by
    default all share one scope. Cells are never empty, so ``count + 1`` cells yield enough peers.
    """
    config = config or SearchTreeConfig()
    assignments = _materialize_assignments(_assign_root_cells(series, scopes, count))
    while True:
        cell_sizes = assignments.groupBy(*_CELL_KEY).agg(
            count_if("is_home").alias("residents"),
            ceil(F.count("*") / config.block_size).alias("blocks"),
        )
        is_oversized = col("residents") > config.leaf_size
        with_sizes = _join_without_broadcast(assignments, cell_sizes, _CELL_KEY)
        if cell_sizes.filter(is_oversized).isEmpty():
            break
        to_reassign = checkpoint_rows(
            _join_without_broadcast(with_sizes.filter(is_oversized), series, ["symbol"])
        )
        num_probes = max(config.probes, count + 1)
        leaf_assignments = with_sizes.filter(~is_oversized).select(*assignments.columns)
        candidate_cells = _find_nearest_child_cells(
            to_reassign, config, num_probes
        ).unionByName(leaf_assignments)
        assignment_key = ["scope", "symbol", "is_home"]
        nearest_cells = top_n_per_key(
            candidate_cells, assignment_key, [desc("similarity"), "cell"], num_probes
        )
        assignments = _materialize_assignments(
            nearest_cells.filter("NOT is_home OR place = 1").drop("place")
        )

    assigned_series = _join_without_broadcast(with_sizes, series, ["symbol"])
    candidate_peers = _compare_in_blocks(
        assigned_series.filter("NOT is_home"),
        assigned_series.filter("is_home"),
        lambda block: _SimilarityBlock(block).best(count + 1),
        _MATCHES_SCHEMA,
    ).filter("symbol != peer")
    neighbours = top_n_per_key(
        candidate_peers, ["scope", "symbol"], [desc("similarity"), "peer"], count
    )
    return neighbours.select("scope", "symbol", "place", "peer", "similarity")


def _join_without_broadcast(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Force a sort-merge join: millions of compressed assignments look small enough to broadcast."""
    return skew_join(left.hint("merge"), right.hint("merge"), join_keys)


def _materialize_assignments(assignments: DataFrame) -> DataFrame:
    """Write one level's assignments to Parquet and read them back.

    A checkpoint would inherit the plan's size estimate, which is squared at each level.
    """
    spark = assignments.sparkSession
    path = f"{create_scratch_dir(spark)}/stays"
    assignments.write.parquet(path)
    return spark.read.schema(assignments.schema).parquet(path)


def _assign_root_cells(
    series: DataFrame, scopes: DataFrame | None, count: int
) -> DataFrame:
    """Assign stocks to root cells, with rows for membership (``is_home``) and for probing.

    Ties go to the smaller symbol, so only the first few of many identical series can be returned as
    peers. The rest get only a probe row, which avoids an all-pairs comparison among duplicates.
    """
    series_hashes = series.select("symbol", xxhash64("days", "returns").alias("shape"))
    if scopes is None:
        series_hashes = series_hashes.withColumn("scope", lit(""))
    else:
        series_hashes = _join_without_broadcast(scopes, series_hashes, ["symbol"])
    members = top_n_per_key(series_hashes, ["scope", "shape"], ["symbol"], count + 1)
    assignments = members.selectExpr("scope", "symbol", "true AS is_home").union(
        series_hashes.selectExpr("scope", "symbol", "false")
    )
    return assignments.withColumns({"cell": col("scope"), "similarity": lit(0.0)})


def _find_nearest_child_cells(
    assignments: DataFrame, config: SearchTreeConfig, num_probes: int
) -> DataFrame:
    """Split oversized cells with k-means and return the nearest child cells for each assignment.

    A child cell is identified by its seed member's symbol. In each iteration, every block computes
    partial sums of its members by nearest centroid, and Spark aggregates them across blocks.
    """
    members = assignments.filter("is_home")
    seeds = top_n_per_key(
        members, _CELL_KEY, [xxhash64("symbol", "cell"), "symbol"], config.branches
    )
    centroids = seeds.filter(col("place") <= 4 * col("residents") / config.leaf_size)
    for _ in range(config.passes):
        centroid = sort_array(collect_list(struct("day", "total")))
        centroids = (
            _compare_in_blocks(
                members,
                centroids,
                lambda block: _SimilarityBlock(block).sums(),
                _SUMS_SCHEMA,
            )
            .groupBy(*_CELL_KEY, "blocks", "symbol", "day")
            .agg(F.sum("total").alias("total"))
            .groupBy(*_CELL_KEY, "blocks", "symbol")
            .agg(centroid["day"].alias("days"), centroid["total"].alias("returns"))
        )
    matches = _compare_in_blocks(
        assignments,
        centroids,
        lambda block: _SimilarityBlock(block).homes(num_probes),
        _MATCHES_SCHEMA,
    )
    return matches.withColumnRenamed("peer", "cell")


def _compare_in_blocks(
    queries: DataFrame,
    targets: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Hash each cell's queries into blocks, replicate its few targets to each, and compare them."""
    block_id = pmod(xxhash64("symbol"), "blocks")
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    partitioned = queries.select(*_SERIES_COLUMNS, block_id.alias("block"), "is_home")
    replicated = targets.select(*_SERIES_COLUMNS, explode(all_block_ids), lit(None))
    return (
        partitioned.union(replicated)
        .groupBy(*_CELL_KEY, "block")
        .applyInArrow(compare, output_schema)
    )


class _SimilarityBlock:
    """The query-by-target similarity matrix for one block."""

    def __init__(self, block: pa.Table):
        self._rows = sort_by_symbol(block)
        is_target = self._rows["is_home"].is_null().to_numpy(zero_copy_only=False)
        self._targets = np.flatnonzero(is_target)
        self._seekers = np.flatnonzero(~is_target)
        vectors = centre_returns(to_return_matrix(self._rows))
        self._vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            1e-300
        )
        self._similarity = self._vectors[self._seekers] @ self._vectors[self._targets].T

    def best(self, count: int) -> pa.Table:
        """Return the top ``count`` targets per query, breaking ties by the smaller symbol."""
        top_indices = np.argsort(-self._similarity, axis=1, kind="stable")[:, :count]
        keys = self._rows.select(["scope", "symbol", "is_home"])
        return (
            pa.table(keys.take(np.repeat(self._seekers, top_indices.shape[1])))
            .append_column(
                "peer", self._rows["symbol"].take(self._targets[top_indices.ravel()])
            )
            .append_column(
                "similarity",
                [np.take_along_axis(self._similarity, top_indices, 1).ravel()],
            )
        )

    def homes(self, count: int) -> pa.Table:
        """Return the ``count`` nearest centroids per query, pinning seeds to their own cells."""
        self._favour_founders()
        return self.best(count)

    def sums(self) -> pa.Table:
        """Sum the query vectors by nearest centroid, returning one row per centroid and day."""
        self._favour_founders()
        is_nearest = np.arange(len(self._targets))[:, None] == self._similarity.argmax(
            axis=1
        )
        totals = is_nearest @ self._vectors[self._seekers]
        days = np.unique(self._rows["days"].flatten())
        keys = self._rows.select([*_CELL_KEY, "blocks", "symbol"])
        return (
            pa.table(keys.take(np.repeat(self._targets, len(days))))
            .append_column("day", [np.tile(days, len(totals))])
            .append_column("total", [totals.ravel()])
        )

    def _favour_founders(self) -> None:
        """Pin each seed to its own cell and break ties with jitter, so every split makes progress."""
        symbols = self._rows["symbol"].to_numpy(zero_copy_only=False)
        self._similarity += 1e-9 * np.random.default_rng(0).random(
            self._similarity.shape
        )
        self._similarity[symbols[self._seekers, None] == symbols[self._targets]] = 2
