"""Synthetic documents and naive reference implementations for testing the operators."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n "),
    (None, "a document that has no id"),
    (904, "a row that occurs twice"),
    (904, "a row that occurs twice"),
    (905, "one of two texts with the same id"),
    (905, "İ ẞ 梦 🙂 the other\x00of them"),
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "digest",
    "node",
    "bucket",
    "first",
    "lines",
    "site",
    "odd.name",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    return docs_df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    distinct_rows = (
        result_df.select(*(col(f"`{name}`") for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert distinct_rows == [("mine",) * len(CONFLICTING_COLUMNS)]


def generate_text(seed: Hashable, num_words: int) -> str:
    """Generate sentences of random words. Texts with different seeds share no phrases."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "à", "in", "to"])
        return "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(4, 9)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def brute_force_components(
    sets: Sequence[set], are_linked: Callable[[set, set], bool]
) -> list[int]:
    """Label each set with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and are_linked(sets[i], sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def share_four_fifths(one: set, other: set) -> bool:
    return bool(one) and 100 * len(one & other) >= 80 * len(one | other)
