"""Test exact deduplication, with and without heavy hitters."""

from hashlib import sha256

import pytest

from closebook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

LONG_TEXT = "Ab é" * 500_000
ROWS = [
    *[(1, "Café"), (2, "CAFé"), (3, "CAFÉ"), (4, "café "), (5, None), (6, "")],
    *[(7, LONG_TEXT), (8, LONG_TEXT.replace("A", "a")), (9, LONG_TEXT + "!")],
    *[(None, "café"), (None, "unnamed"), (10, "twice"), (10, "twice")],
    *((doc_id, "Hot") for doc_id in range(100, 120)),
]


@pytest.mark.parametrize("heavy_share", [0.001, 0.3, 1.0])
def test_keeps_max_id_regardless_of_heavy_hitter_threshold(spark, heavy_share):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "keep_id", "kept")
    actual = to_sorted_tuples(find_exact_duplicates(docs_df, heavy_share))
    assert [row[:4] for row in actual] == [
        *[(None, None, 1, True), (None, 2, 3, False)],
        *[(1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True)],
        *[
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 8, 2, False),
            (8, 8, 2, True),
            (9, 9, 1, True),
        ],
        *[(10, 10, 2, True)] * 2,
        *((doc_id, 119, 20, doc_id == 119) for doc_id in range(100, 120)),
    ]
    digests = {row[0]: row[4] for row in actual}
    assert digests[3] == sha256("cafÉ".encode()).hexdigest()
    assert digests[5] == sha256(b"").hexdigest()


def test_only_verified_frequent_digests_are_broadcast(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 10 = 1 THEN 'b' ELSE string(id % 5000) END"
    digests_df = spark.range(30_000, numPartitions=20).selectExpr(
        "id doc_id", f"{digest_expr} digest"
    )
    assert to_sorted_tuples(find_heavy_hitters(digests_df, 0.05)) == [
        ("a", 29_997, 10_000),
        ("b", 29_981, 2000),
    ]


def test_drop_keeps_one_row_per_text_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), 0.3
    )
    assert [row[0] for row in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        2,
        3,
        4,
        6,
        8,
        9,
        10,
        119,
    ]
    assert_columns_preserved(deduped_df)
