"""Approximate nearest neighbour search using LSH collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (VLDB 2015). Vectors are projected onto random lines and sorted along each. A vector
collides with a query on a line if it falls in the window centred on the query's projection. Virtual
rehashing progressively widens the windows, and vectors with enough collisions are scored exactly.

Each vector belongs to exactly one shard of bounded size. A task indexes a shard and searches it for
one block of queries; Spark then merges each query's top-k results across shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from closebook.llm.arrays import lists_to_matrix

_DIAMETER = 2.0
_INITIAL_RADIUS = 0.125


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Settings for query-aware LSH with ``lines`` random projections.

    At search radius ``r`` a window has half-width ``window * r``, and ``r`` grows by a factor of
    ``growth``. The collision threshold is ``margin`` standard deviations below the expected count
    for a vector at distance ``r``, so a margin of 2 gives about 98% recall at that distance and
    higher recall for closer vectors.
    """

    lines: int = 128
    window: float = 1.1
    growth: float = 2.0
    margin: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.lines < 1 or self.window <= 0 or self.growth <= 1:
            raise ValueError(
                "lines and window must be positive, and growth more than 1"
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored exactly."""
        p_collision = math.erf(self.window / math.sqrt(2))
        stddev = math.sqrt(self.lines * p_collision * (1 - p_collision))
        return max(1, math.floor(self.lines * p_collision - self.margin * stddev))


class ShardIndex:
    """An index of one shard's vectors, sorted along each random projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionCountingConfig
    ) -> None:
        self._ids, self._hashing = ids, config
        self._vectors, self._norms = _rescale_with_norms(vectors)
        shape = (config.lines, vectors.shape[1])
        self._lines = np.random.default_rng(config.seed).standard_normal(shape)
        projections = self._lines @ self._vectors.T / self._norms
        order = np.argsort(projections, axis=1)
        # Offset the projections into disjoint ranges so that one binary search covers them all.
        spacing = 4 * (
            np.linalg.norm(self._lines, axis=1).max() + config.window * _DIAMETER
        )
        self._origins = spacing * np.arange(config.lines)
        self._sorted = (
            np.take_along_axis(projections, order, 1) + self._origins[:, None]
        ).ravel()
        self._places = np.argsort(order, axis=1).astype(np.min_scalar_type(len(ids)))

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of all scored vectors, most similar first.

        ``query_id`` is excluded. The search stops once ``k`` scored vectors lie within the radius,
        or every vector has been scored.
        """
        (query,), (norm,) = _rescale_with_norms(query[None])
        centres = self._lines @ query / norm + self._origins
        is_unseen = self._ids != query_id
        ids, scores = self._ids[:0], np.zeros(0)
        radius, target_radius = 0.0, _DIAMETER
        while radius < target_radius:
            radius = min(
                target_radius, max(_INITIAL_RADIUS, radius * self._hashing.growth)
            )
            collisions = self._collisions(centres, self._hashing.window * radius)
            threshold = self._hashing.threshold if radius < _DIAMETER else 0
            candidates = np.flatnonzero(is_unseen & (collisions >= threshold))
            is_unseen[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, cosines)
            if len(scores) >= k:
                target_radius = math.sqrt(
                    min(4.0, max(0.0, 2 - 2 * np.partition(scores, -k)[-k]))
                )
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]

    def _collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the projections on which it falls inside the query's window.

        Ranks are unsigned, so a rank below the window wraps around and fails the upper-bound check.
        """
        bounds = np.searchsorted(
            self._sorted, [centres - half_width, centres + half_width]
        )
        low, high = (bounds - len(self._ids) * np.arange(len(centres))).astype(
            self._places.dtype
        )
        in_window = self._places - low[:, None] < (high - low)[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: CollisionCountingConfig | None = None,
    shard_rows: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the exact cosine similarity in double precision; ties go to the
    smaller id. A query searches all vectors with the same dimension and a different id, and returns
    them all if there are fewer than ``k``. Rows with a null id are ignored, as are vectors that are
    null, empty, all zero, or contain a null or non-finite value. Duplicate ids resolve to the
    maximum vector. Empty input gives an empty result.
    """
    config = config or CollisionCountingConfig()
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            index = ShardIndex(*_extract_ids_and_vectors(shard), config)
            for query_id, query in zip(*_extract_ids_and_vectors(block), strict=True):
                ids, scores = index.search(query, query_id, k)
                results.append(
                    (np.full_like(ids[:k], query_id), ids[:k].copy(), scores[:k].copy())
                )
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    tile_keys = ["shard", "block", "dimensions"]
    num_partitions = min(
        num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiled_vectors = _filter_valid_vectors(vectors).select(
        "*",
        _assign_partition(num_shards, "shard"),
        _replicate_to_partitions(num_blocks, "block"),
    )
    tiled_queries = _filter_valid_vectors(queries).select(
        "*",
        _replicate_to_partitions(num_shards, "shard"),
        _assign_partition(num_blocks, "block"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiled_vectors.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(
            tiled_queries.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _assign_partition(num_partitions: int, col_name: str) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int").alias(col_name)


def _replicate_to_partitions(num_partitions: int, col_name: str) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1))).alias(col_name)


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), lists_to_matrix(
        table["vector"].combine_chunks()
    ).astype(np.float64)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their norms.

    The scaling prevents overflow without changing cosine similarities.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
