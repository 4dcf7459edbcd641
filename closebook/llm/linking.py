"""Cluster similar texts that share a bucket, without materialising every pair in the bucket.

1. Each text that shares a bucket is assigned an *anchor*: the text in its buckets with the largest
   total bucket size, which in a cluster of near duplicates is the most representative. It is
   compared with that anchor only. Texts that match form one *anchor group* (the ``circle`` column),
   and those that do not form another.
2. A matched group is already connected, so its members are never compared with each other. All
   other pairs in a bucket are: a text probes each group that shares a bucket with it and is at
   least as large as its own. The group (build side) and its probe rows are partitioned into tiles
   of bounded size, and each tile emits a spanning forest rather than all matching pairs.
3. Union-find merges the edges from both steps into connected components.

The choice of anchors never affects connectivity. A cluster of near duplicates costs one comparison
per member. Only dissimilar texts that share buckets cost more, and that work is spread over tiles.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebook.llm.arrays import lengths_to_bounds, lists_to_matrix
from closebook.llm.counting import count_duplicate_hashes
from closebook.llm.staging import Store, checkpoint_and_clean_shuffle
from closebook.llm.union_find import DisjointSets, union_find
from closebook.operators.joins import broadcast_if_small, skew_join

TILE_BYTES = 1 << 19

_PRECISION = 1_000_000
_ROW_BYTES = 256
_PROBE_TO_BUILD_RATIO = 2


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for treating two texts as a match.

    Their signatures must agree in at least ``min_agreement`` positions, and their ``shingles`` must
    have a Jaccard similarity of at least ``threshold``, which is rounded to six decimal places.
    """

    shingles: Callable[[str], set]
    threshold: float
    min_agreement: int

    def is_reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check pairs of sets against the Jaccard threshold using exact integer arithmetic.

        ``overlaps`` holds each pair's intersection size, and ``size_sums`` its summed set sizes.
        """
        return overlaps * _PRECISION >= round(self.threshold * _PRECISION) * (
            size_sums - overlaps
        )


def find_similar_groups(
    entries: DataFrame,
    entry_count: int,
    attach_texts: Callable[[DataFrame], DataFrame],
    likeness: SimilarityCriteria,
    store: Store,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest (root) node in its group.

    ``entries`` has ``entry_count`` rows, one per bucket of each distinct text, with long columns
    ``node`` and ``bucket`` (a hash). Signatures that meet the minimum agreement must share a
    bucket. ``attach_texts`` adds ``signature`` and ``text`` to a DataFrame of nodes; it is called
    once, on the nodes that share a bucket.
    """
    shared_buckets = checkpoint_and_clean_shuffle(
        count_duplicate_hashes(entries.select("bucket"), entry_count)
    )
    bucket_members = checkpoint_and_clean_shuffle(
        entries.join(
            broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
        )
    )
    candidates = store(
        attach_texts(checkpoint_and_clean_shuffle(_select_anchors(bucket_members)))
    )
    anchor_groups = _build_anchor_groups(candidates, likeness)
    tiles = _build_tiles(
        candidates,
        anchor_groups,
        checkpoint_and_clean_shuffle(_build_probe_rows(bucket_members, anchor_groups)),
        tile_bytes,
    )
    anchor_edges = anchor_groups.filter("circle.passed").selectExpr(
        "node", "circle.anchor AS other"
    )
    tile_edges = tiles.mapInArrow(
        partial(_build_spanning_forests, likeness=likeness), "node long, other long"
    )
    return union_find(
        checkpoint_and_clean_shuffle(anchor_edges.unionByName(tile_edges))
    )


def _select_anchors(bucket_members: DataFrame) -> DataFrame:
    """Assign each ``node`` an ``anchor``. The weight includes a tiebreaker to avoid a sort."""
    tiebreaker = xxhash64("node") / 2.0**64
    weights = bucket_members.groupBy("node").agg(
        (F.sum("size") + tiebreaker).alias("weight")
    )
    bucket_anchors = (
        bucket_members.join(weights, "node")
        .groupBy("bucket")
        .agg(
            max_by("node", "weight").alias("heaviest"), F.max("weight").alias("weight")
        )
    )
    return (
        skew_join(bucket_members, bucket_anchors, ["bucket"])
        .groupBy("node")
        .agg(max_by("heaviest", "weight").alias("anchor"))
    )


def _build_anchor_groups(
    candidates: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Return each ``node`` with its ``bytes`` and anchor group (``circle``).

    The group struct sorts by the group's total bytes.
    """

    def matches_anchor(
        texts: pa.Array,
        signatures: pa.Array,
        anchor_texts: pa.Array,
        anchor_signatures: pa.Array,
    ) -> pa.Array:
        agreement = (
            lists_to_matrix(signatures) == lists_to_matrix(anchor_signatures)
        ).sum(axis=1)
        is_candidate = agreement >= likeness.min_agreement
        overlaps, size_sums = np.zeros((2, len(texts)), np.int64)
        pairs = (
            (row, anchor_texts[row].as_py())
            for row in np.flatnonzero(is_candidate).tolist()
        )
        for anchor_text, rows in groupby(pairs, key=lambda pair: pair[1]):
            if anchor_text is not None:
                anchor_shingles = likeness.shingles(anchor_text)
                for row, _ in rows:
                    shingles = likeness.shingles(texts[row].as_py())
                    overlaps[row], size_sums[row] = len(
                        shingles & anchor_shingles
                    ), len(shingles) + len(anchor_shingles)
        return pa.array(is_candidate & likeness.is_reached(overlaps, size_sums))

    anchors = candidates.select(
        col("node").alias("anchor"),
        col("text").alias("anchor_text"),
        col("signature").alias("anchor_signature"),
    )
    is_not_anchor = col("node") != col("anchor")
    is_match = arrow_udf(matches_anchor, "boolean")(
        when(is_not_anchor, col("text")),
        "signature",
        when(is_not_anchor, col("anchor_text")),
        "anchor_signature",
    )
    match_results = checkpoint_and_clean_shuffle(
        skew_join(candidates, anchors, ["anchor"]).select(
            "node",
            "anchor",
            (octet_length("text") + _ROW_BYTES).alias("bytes"),
            is_match.alias("passed"),
        )
    )
    group_sizes = match_results.groupBy("anchor", "passed").agg(
        F.sum("bytes").alias("total")
    )
    return checkpoint_and_clean_shuffle(
        skew_join(match_results, group_sizes, ["anchor", "passed"]).select(
            "node", "bytes", struct("total", "anchor", "passed").alias("circle")
        )
    )


def _build_probe_rows(bucket_members: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    """Repeat each row of ``anchor_groups`` once for every group it must probe (``visited``)."""
    grouped_members = bucket_members.select("node", "bucket").join(
        anchor_groups, "node"
    )
    bucket_groups = grouped_members.select(
        "bucket", col("circle").alias("visited")
    ).distinct()
    should_probe = expr(
        "circle < visited OR (circle = visited AND NOT circle.passed AND circle.total > bytes)"
    )
    return (
        skew_join(grouped_members, bucket_groups, ["bucket"], also=should_probe)
        .drop("bucket")
        .distinct()
    )


def _build_tiles(
    candidates: DataFrame,
    anchor_groups: DataFrame,
    probe_rows: DataFrame,
    tile_bytes: int,
) -> DataFrame:
    """Partition rows by tile, build side first. Each probe/build pair lands in exactly one tile."""

    def assign_partition(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def replicate_to_partitions(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    grid_sizes = probe_rows.groupBy("visited").agg(
        ceil(col("visited.total") / tile_bytes).alias("rows"),
        ceil(F.sum("bytes") / (_PROBE_TO_BUILD_RATIO * tile_bytes)).alias("columns"),
    )
    build_rows = anchor_groups.withColumns(
        {"visited": col("circle"), "visits": lit(False)}
    )
    all_rows = build_rows.unionByName(probe_rows.withColumn("visits", lit(True)))
    replicated_rows = (
        skew_join(all_rows, grid_sizes, ["visited"])
        .join(candidates.select("node", "signature", "text"), "node")
        .withColumn(
            "copies", when(col("visits"), col("rows")).otherwise(col("columns"))
        )
        .withColumn("copy", replicate_to_partitions("copies"))
    )
    grid_row = when(col("visits"), col("copy")).otherwise(assign_partition("rows"))
    grid_column = when(col("visits"), assign_partition("columns")).otherwise(
        col("copy")
    )
    return (
        replicated_rows.select(
            xxhash64("visited", grid_row, grid_column).alias("tile"),
            "visits",
            "node",
            "circle.anchor",
            "circle.passed",
            "signature",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "visits", "node")
    )


class _TileRow(NamedTuple):
    tile: int
    visits: bool
    node: int
    anchor: int
    passed: bool
    signature: np.ndarray
    text: pa.Scalar

    @property
    def label(self) -> int:
        """The union-find label: the anchor if this row matched it, otherwise the row's own node."""
        return self.anchor if self.passed else self.node


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityCriteria
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[_TileRow]:
        scalar_cols = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in _TileRow._fields[:5]
        )
        return map(
            _TileRow, *scalar_cols, lists_to_matrix(batch["signature"]), batch["text"]
        )

    all_rows = (row for batch in batches if len(batch) for row in iter_rows(batch))
    for _, tile in groupby(all_rows, key=lambda row: row.tile):
        if len(edges := _build_spanning_forest(tile, likeness).links()):
            yield edges


def _build_spanning_forest(
    tile: Iterable[_TileRow], likeness: SimilarityCriteria
) -> DisjointSets:
    """Link each probe row to matching build rows, unless already connected to all build rows."""
    sets, build_index = DisjointSets(), None
    for is_probe_side, rows in groupby(tile, key=lambda row: row.visits):
        if not is_probe_side:
            build_index = _BuildSideIndex(list(rows), likeness)
        elif build_index:
            for row in rows:
                if not (
                    build_index.passed
                    and sets.find(row.label) == sets.find(build_index.anchor)
                ):
                    for label in build_index.labels_like(row):
                        sets.union(label, row.label)
    return sets


class _BuildSideIndex:
    """An index of a tile's build rows, which all belong to one anchor group.

    Shingles are dictionary-encoded so that a probe row is compared in one vectorised pass.
    """

    def __init__(self, rows: list[_TileRow], likeness: SimilarityCriteria) -> None:
        self.anchor = rows[0].anchor
        self.passed = rows[0].passed
        self._likeness = likeness
        self._nodes = np.array([row.node for row in rows])
        self._labels = np.array([row.label for row in rows])
        self._signatures = np.array([row.signature for row in rows])
        self._numbers = shingle_ids = defaultdict(count().__next__)

        def encode_shingles(row_index: int) -> np.ndarray:
            shingles = likeness.shingles(rows[row_index].text.as_py())
            return np.fromiter(
                map(shingle_ids.__getitem__, shingles), np.intp, len(shingles)
            )

        self._numbered = cache(encode_shingles)

    def labels_like(self, probe: _TileRow) -> set[int]:
        """Return the labels of build rows matching ``probe``, skipping pairs compared elsewhere."""
        agreement = (self._signatures == probe.signature).sum(axis=1)
        is_candidate = (agreement >= self._likeness.min_agreement) & (
            self._nodes != probe.anchor
        )
        if (probe.anchor, probe.passed) == (self.anchor, self.passed):
            is_candidate &= self._nodes > probe.node
        candidate_indices = np.flatnonzero(is_candidate)
        if not len(candidate_indices):
            return set()
        build_shingles = list(map(self._numbered, candidate_indices.tolist()))
        probe_shingles = self._likeness.shingles(probe.text.as_py())
        in_probe = np.zeros(len(self._numbers) + 1, bool)
        in_probe[
            np.fromiter(
                map(self._numbers.get, probe_shingles, repeat(-1)),
                np.intp,
                len(probe_shingles),
            )
        ] = True
        sizes = np.array(list(map(len, build_shingles)))
        overlaps = np.add.reduceat(
            in_probe.take(np.concatenate(build_shingles)), lengths_to_bounds(sizes)[:-1]
        )
        is_match = self._likeness.is_reached(overlaps, sizes + len(probe_shingles))
        return set(self._labels[candidate_indices[is_match]].tolist())
