"""Tests for line, paragraph and passage deduplication."""

import random

from pyspark.sql.functions import col

from closebook.llm.corpus import Corpus
from closebook.llm.substring_dedup import UnitConfig, remove_repeated_units
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LINE_UNITS = UnitConfig(min_words=1, passage_words=None)


def deduplicate_and_verify_spans(spark, texts, *options):
    """Return deduplicated texts, asserting that each equals its input minus ``removed_spans``."""
    result_df = remove_repeated_units(documents(spark, enumerate(texts)), *options)
    rows = sorted(result_df.collect())
    for text, row in zip(texts, rows, strict=True):
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(text),
        ]
        assert offsets == sorted(offsets) and row.removed_chars == len(text) - len(
            row.text
        )
        assert row.text == "".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
    return [row.text for row in rows]


def test_line_dedup_matches_set_based_reference(spark):
    rng = random.Random(1)
    lines = [generate_text(n, rng.randint(1, 9)) for n in range(400)]
    formatters = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=5))
        for _ in range(200)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if (key := tuple(line.lower().split())) not in seen:
                seen.add(key)
                expected[-1].append(line)
    assert [
        text.splitlines()
        for text in deduplicate_and_verify_spans(spark, texts, LINE_UNITS)
    ] == expected


def test_paragraph_dedup_respects_ranking_and_min_words(spark):
    texts = ["🙂 ﬁne\nday\n\nbye\n\nown", "bye\n \n🙂 FINE day\n\n🙂 fine"]
    config = UnitConfig("paragraph", min_words=2, passage_words=None)
    assert deduplicate_and_verify_spans(spark, texts, config) == [
        texts[0],
        "bye\n \n🙂 fine",
    ]
    assert deduplicate_and_verify_spans(spark, texts, config, [-col("doc_id")]) == [
        "bye\n\nown",
        texts[1],
    ]


def test_removes_inline_fifty_word_duplicates_and_preserves_other_text(spark):
    passages = [generate_text(("passage", n), 50 if n < 40 else 39) for n in range(50)]
    contexts = [
        (generate_text(("before", n), 30) + f" <{n} ", f" {n}> " + generate_text(n, 30))
        for n in range(100)
    ]
    texts = [
        prefix + passages[n % 50] + suffix
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    deduped = deduplicate_and_verify_spans(spark, texts)
    assert deduped[:50] == texts[:50] and deduped[90:] == texts[90:]
    for text, (prefix, suffix) in zip(deduped[50:90], contexts[50:90], strict=True):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) <= 62 + 10


def test_removes_entire_duplicate_passage_when_its_substring_appears_first(spark):
    passages = [generate_text(("passage", n), 50 + n) for n in range(30)]
    substrings = [" ".join(passage.split()[2:47]) for passage in passages]
    contexts = [
        (generate_text(("before", n), 30) + f" <{n} ", f"{n}> " + generate_text(n, 30))
        for n in range(90)
    ]
    bodies = [*substrings, *passages, *passages]
    texts = [
        f"{prefix}{body} {suffix}"
        for body, (prefix, suffix) in zip(bodies, contexts, strict=True)
    ]
    deduped = deduplicate_and_verify_spans(spark, texts)
    assert deduped[:30] == texts[:30] and deduped[60:] == [
        prefix + suffix for prefix, suffix in contexts[60:]
    ]
    assert (
        deduplicate_and_verify_spans(spark, texts[::-1], UnitConfig(), [-col("doc_id")])
        == deduped[::-1]
    )


def test_long_duplicates_and_periodic_texts_keep_one_occurrence(spark):
    long_text = generate_text("long", 300_000)
    assert deduplicate_and_verify_spans(
        spark, [long_text, long_text, "la " * 5000]
    ) == [long_text, "", "la " * 40]


def test_short_duplicate_documents_are_emptied(spark):
    mixed_text = generate_text("line", 25) + "\nsee you"
    texts = ["good day", "Good  day", "good day to you", mixed_text, mixed_text]
    assert deduplicate_and_verify_spans(spark, texts) == [
        "good day",
        "",
        "good day to you",
        mixed_text,
        "",
    ]


def test_texts_are_shuffled_once(spark, market):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = remove_repeated_units(Corpus(session, market).documents).select(
        "doc_id", "text"
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 2


def test_edge_case_rows_are_preserved(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, EDGE_CASE_ROWS[4][1])])
    result_df = remove_repeated_units(
        with_conflicting_columns(docs_df, "removed_spans"), LINE_UNITS
    )
    assert to_sorted_tuples(result_df, "doc_id", "text") == to_sorted_tuples(
        documents(spark, [*EDGE_CASE_ROWS, (None, "")])
    )
    assert_columns_preserved(result_df)


def test_units_include_text_hash_only_for_duplicate_doc_ids(spark):
    for last_id, is_hashed in ((3, False), (2, True)):
        docs_df = documents(
            spark, [(1, "a b\nc"), (2, "a b\nd"), (last_id, "e\nc")]
        ).checkpoint()
        result_df = remove_repeated_units(docs_df, LINE_UNITS)
        assert to_sorted_tuples(result_df, "doc_id", "text") == [
            (1, "a b\nc"),
            (2, "d"),
            (last_id, "e\n"),
        ]
        assert (
            "xxhash64" in result_df._jdf.queryExecution().optimizedPlan().toString()
        ) == is_hashed
