"""Test range-based duplicate hash counting against a plain groupBy count."""

import pytest

from closebook.llm.counting import count_duplicate_hashes
from tests.comparing import to_sorted_tuples


@pytest.mark.parametrize("total", [0, 90_000, 10**13])
def test_counts_are_exact_regardless_of_estimated_total(spark, total):
    skewed_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 80000)) hash"
    )
    boundary_df = spark.range(4).selectExpr(
        "if(id < 2, 9223372036854775807L, -9223372036854775808L)"
    )
    hashes_df = skewed_df.union(boundary_df)
    expected = to_sorted_tuples(hashes_df.groupBy("hash").count().filter("count > 1"))
    assert len(expected) > 3000
    assert (
        to_sorted_tuples(count_duplicate_hashes(hashes_df, total, at_once=15_000))
        == expected
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_returns_empty_result_without_duplicates(spark, rows):
    result_df = count_duplicate_hashes(
        spark.range(rows).selectExpr("xxhash64(id) hash"), rows
    )
    assert (result_df.columns, result_df.collect()) == (["hash", "size"], [])
