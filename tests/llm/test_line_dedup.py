"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pyarrow as pa

from closebook.llm.arrays import lists_to_matrix
from closebook.llm.line_dedup import LineMinHash, remove_similar_lines
from closebook.llm.union_find import union_find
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


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(6)
    lines = [generate_text(n, 30) for n in range(60)]
    for n in range(240):
        lines.append(
            replace_random_words(
                rng.choice(lines[:3] + lines[-5:]), n, rng.randrange(4)
            )
        )
    rng.shuffle(lines)
    shingle_sets = [
        {line[start : start + 8] for start in range(len(line) - 7)} for line in lines
    ]
    component_ids = brute_force_components(shingle_sets, share_four_fifths)
    assert 80 < len(set(component_ids)) < 220

    rows = [(start, "\n".join(lines[start : start + 5])) for start in range(0, 300, 5)]
    deduped_df = remove_similar_lines(documents(spark, rows), tile_bytes=3000)
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines") == [
        (
            start,
            "\n".join(
                lines[n] for n in range(start, start + 5) if component_ids[n] == n
            ),
            [n for n in range(5) if component_ids[start + n] != start + n],
        )
        for start, _ in rows
    ]


def test_lsh_bands_meet_expected_recall_on_short_and_long_lines():
    minhash = LineMinHash()
    assert minhash.recall(0.8) > 0.99
    for num_words, num_edits in ((18, 1), (180, 11)):
        pairs = [
            (
                line := generate_text(n, num_words),
                replace_random_words(line, n, num_edits),
            )
            for n in range(1500)
        ]
        pairs = [
            pair for pair in pairs if share_four_fifths(*map(minhash.shingles, pair))
        ]
        sides = zip(*pairs, strict=True)
        left, right = (
            lists_to_matrix(minhash.band_hashes(pa.array(side))) for side in sides
        )
        assert len(pairs) > 200 and (left == right).any(axis=1).mean() >= 0.99


def test_handles_edge_cases_blank_lines_and_high_frequency_line(spark):
    long_text = generate_text("long", 50_000)
    cases = [
        ((1, "Hi\n\n \nHI\r\nho"), "Hi\n\n \nho"),
        ((2, long_text), long_text),
        ((3, f"{replace_random_words(long_text, 0, 9)}\n\nhi"), None),
        ((None, "a ROW that\toccurs  twice\nbut not this"), "but not this"),
        *(((n, f"hi\n{n}"), str(n)) for n in range(10, 200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *(row for row, _ in cases)])
    )
    deduped_df = remove_similar_lines(docs_df, drop_emptied=True)
    expected = [*EDGE_CASE_ROWS, *((row[0], text) for row, text in cases if text)]
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == to_sorted_tuples(
        documents(spark, expected)
    )
    assert_columns_preserved(deduped_df)


def test_short_lines_match_exactly_after_normalising_case_and_whitespace(spark):
    rows = [(1, "a é"), (2, "A\tÉ\n\x0b a \x0c\r é \r\naé\n\x0b\n\x0b")]
    deduped_df = remove_similar_lines(documents(spark, rows))
    assert to_sorted_tuples(deduped_df) == [
        (1, "a é", []),
        (2, "aé\n\x0b\n\x0b", [0, 1]),
    ]


def test_union_find_merges_chains_across_partitions(spark):
    edges_df = (
        spark.range(200)
        .filter("id != 99")
        .selectExpr("id node", "id + 1 other")
        .repartition(5)
    )
    expected = [
        (node, 0 if node < 100 else 100) for node in range(201) if node not in (0, 100)
    ]
    assert to_sorted_tuples(union_find(edges_df, links_per_task=40)) == expected
