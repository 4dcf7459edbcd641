"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.arrays import lists_to_matrix, matrix_to_lists
from closebook.llm.near_dedup import (
    MultiIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    brute_force_components,
    generate_text,
    share_four_fifths,
    with_conflicting_columns,
)

FOUR_GRAM_INDEX = MultiIndex(shingle_words=4)


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    }


def test_components_match_brute_force_reference(spark):
    rng = random.Random(10)
    base_text = generate_text("crowd", 120)
    texts = [replace_random_words(base_text, n, rng.randrange(7)) for n in range(200)]
    for n in range(200):
        texts.append(
            replace_random_words(texts[-1], n, rng.randrange(5))
            if n % 10
            else generate_text(n, 100)
        )
    numbers = [str(n) for n in range(24)]
    texts += [" ".join(numbers[:length]) for length in (19, 23)]
    texts += ["x ".join(numbers[:length]) + "x" for length in (19, 24)]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a\xa0b c",
        "a b c",
        "z " * 99,
    ]
    rng.shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force_components(shingle_sets, share_four_fifths)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), FOUR_GRAM_INDEX, tile_bytes=20_000
    )
    assert to_sorted_tuples(result_df) == [
        (n, len(shingle_sets[n]), root, root == n)
        for n, root in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=6, chunk_size=7, chunk_errors=2)]
)
def test_signatures_within_max_distance_always_share_a_bucket(spark, index):
    rng = np.random.default_rng(2)
    # Worst case: one chunk per row is at the error limit and the rest exceed it by one.
    # In the last row, every chunk exceeds the limit.
    shape = (100, index.chunks, index.chunk_size)
    errors = np.full(shape[:2], index.chunk_errors + 1)
    errors[np.arange(99), rng.integers(index.chunks, size=99)] -= 1
    perturbed = (rng.random(shape).argsort(axis=2) < errors[:, :, None]).reshape(
        100, -1
    )
    assert set(perturbed[:99].sum(axis=1)) == {index.max_distance}

    signatures = matrix_to_lists(
        np.vstack([np.zeros(index.length), perturbed]).astype(np.int16)
    )
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(101), "signature": signatures})
    )
    entries_df = index.entries(signatures_df)
    candidates_df = entries_df.join(
        entries_df.filter("node = 0").select("bucket"), "bucket", "left_semi"
    )
    assert to_sorted_tuples(candidates_df.select("node").distinct()) == [
        (node,) for node in range(100)
    ]


def test_signature_agreement_estimates_jaccard_with_binomial_error():
    pairs = [
        (text := generate_text(n, 200), replace_random_words(text, n, 6))
        for n in range(1000)
    ]
    shingle_pairs = [(shingles(left), shingles(right)) for left, right in pairs]
    jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_pairs]
    )
    sketches = (
        FOUR_GRAM_INDEX.sketches(pa.array(side)) for side in zip(*pairs, strict=True)
    )
    left, right = (lists_to_matrix(side.field("signature")) for side in sketches)
    errors = (left == right).mean(axis=1) - jaccard
    assert abs(errors.mean()) < 0.005 and errors.std() < 1.1 * (0.8 * 0.2 / 80) ** 0.5
    assert FOUR_GRAM_INDEX.recall(0.8) > 0.9999


def test_drop_keeps_one_row_per_component_and_each_edge_case_once(spark):
    long_text = generate_text("long", 200_000)
    duplicates = [
        (2, replace_random_words(long_text, 0, 50)),
        (None, long_text),
        *((n, "Hot text") for n in range(11, 300)),
    ]
    expected = [(1, long_text), (10, "hot  text"), *dict.fromkeys(EDGE_CASE_ROWS)]
    docs_df = with_conflicting_columns(
        documents(spark, [*duplicates, *expected, *EDGE_CASE_ROWS])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == to_sorted_tuples(
        documents(spark, expected)
    )
    assert_columns_preserved(deduped_df)
