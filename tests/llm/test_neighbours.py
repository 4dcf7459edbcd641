"""Test collision-counting nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.arrays import lists_to_matrix
from closebook.llm.corpus import Corpus
from closebook.llm.neighbours import (
    CollisionCountingConfig,
    ShardIndex,
    find_nearest_neighbours,
)
from closebook.llm.queries import embedding_neighbours
from tests.comparing import to_sorted_tuples
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    return spark.createDataFrame(pa.table(columns))


def recall(neighbours_df, vectors, query_ids):
    """Return recall@5 against exact cosine similarity. IDs are row indices in ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = to_sorted_tuples(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in rows:
        cosines = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(cosines[vec_id], abs=1e-12)
        hits += score >= np.sort(np.delete(cosines, query_id))[-5] - 1e-12
    return hits / len(rows)


def test_recall_on_corpus_embeddings(spark, large_market):
    table = Corpus(spark, large_market).embeddings.toArrow().sort_by("vec_id")
    vectors = lists_to_matrix(table["embedding"].combine_chunks()).astype(float)
    neighbours_df = embedding_neighbours(spark, large_market)
    assert recall(neighbours_df, vectors, range(0, len(vectors), 50)) >= 0.95


def test_recall_across_shards_with_clusters_and_duplicates(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, 32))[np.arange(3000) % 30]
    vectors += rng.normal(size=(3000, 32)) / 3
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), shard_rows=500, block_rows=25
    )
    assert recall(neighbours_df, vectors, range(0, 3000, 50)) >= 0.95
    assert [
        row[2] for row in to_sorted_tuples(neighbours_df.filter("query_id = 150"))
    ] == [0, 3, 6, 9, 12]


def test_search_verifies_few_candidates_for_well_separated_clusters():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(200, 64)), 20, axis=0)
    vectors += rng.normal(size=vectors.shape) / 3
    verified, _ = ShardIndex(
        np.arange(4000), vectors, CollisionCountingConfig()
    ).search(vectors[7], 7, 5)
    assert 5 <= len(verified) < 40


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        *[
            (0, [1, 0]),
            (1, [-1e300, 0]),
            (2, [0, 1e-300]),
            (3, [0, 2]),
            (3, [0, 2]),
            (3, [-5, 1]),
        ],
        *[
            (4, None),
            (5, []),
            (6, [0, 0]),
            (7, [1, None]),
            (8, [1, math.nan]),
            (9, [math.inf, 0]),
        ],
        *[(None, [1, 0]), (10, [1, 0, 0])],
    ]
    df = with_conflicting_columns(
        embeddings(spark, rows), "id", "vector", "shard", "score"
    )
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id > 3 OR vec_id IS NULL")
    )
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]
