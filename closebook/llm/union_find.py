"""Distributed union-find: each task builds a disjoint-set forest, and Spark merges the forests."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.operators.components import connected_components

LINKS_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64())])
LINKS_PER_TASK = 500_000


class DisjointSets:
    """Union-find over integers with path halving. The root of a set is its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while (parent := self._parents.get(node, node)) != node:
            self._parents[node] = node = self._parents.get(parent, parent)
        return node

    def union(self, node: int, other: int) -> None:
        """Merge the sets containing the two nodes."""
        min_root, max_root = sorted((self.find(node), self.find(other)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        nodes = list(self._parents)
        return pa.record_batch(
            [nodes, list(map(self.find, nodes))], schema=LINKS_SCHEMA
        )


def union_find(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node it is connected to.

    ``edges`` has columns ``node`` and ``other`` and should be stored or checkpointed. Each task
    reduces about ``links_per_task`` edges to a flat forest. Trees that share a node are then merged
    and flattened iteratively, with a checkpoint after each iteration.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = DisjointSets()
        for batch in batches:
            if len(forest) > links_per_task:
                yield forest.links()
                forest = DisjointSets()
            for edge in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist(), strict=True
            ):
                forest.union(*edge)
        yield forest.links()

    n_partitions = 1 + edges.count() // links_per_task
    forest_edges = edges.coalesce(n_partitions).mapInArrow(
        build_forests, "node long, other long"
    )
    return connected_components(forest_edges, "node", "other")
