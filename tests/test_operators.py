"""Tests for the generic operators against brute-force references on skewed input."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from closebook.operators import checks
from closebook.operators.components import connected_components
from closebook.operators.history import Scd2Spec
from closebook.operators.ranking import median_by_position, with_position
from closebook.operators.windows import compute_trailing_extremes
from closebook.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from closebook.session import checkpoint_rows
from closebook.sources.literals import create_local_df
from tests.building import at, settings
from tests.comparing import to_sorted_tuples

START_DATE = date(1969, 12, 1)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_median_is_exact_across_group_sizes_and_ties(spark):
    rng = random.Random(0)
    groups = [
        [0.0 if rng.random() < tie_rate else rng.gauss(0.3, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 10, 25, 26, 2000, 2001)
        for tie_rate in (0, 0.35, 1)
    ]
    rows = [
        (group_id, *item)
        for group_id, group in enumerate(groups)
        for item in enumerate(group)
    ]
    df = create_local_df(spark, schema(group=INT, id=INT, value=DOUBLE), rows)
    ranked_df = with_position(df, ["group"], ["value", "id"])
    medians_df = ranked_df.groupBy("group").agg(median_by_position("value"))
    assert to_sorted_tuples(medians_df) == list(
        enumerate(map(statistics.median, groups))
    )


def test_positions_are_contiguous_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), rng.choice([0, 0, 1, 2]), n) for n in range(3000)]
    df = create_local_df(spark, schema(group=STRING, value=INT, id=INT), rows)
    groups = [sorted(row for row in rows if row[0] == name) for name in "abc"]
    expected = [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group)
    ]
    ranked_df = with_position(df, ["group"], ["value", "id"])
    assert (
        to_sorted_tuples(ranked_df, "group", "value", "id", "position", "group_size")
        == expected
    )


@pytest.mark.parametrize("days", [1, 7, 365])
def test_trailing_extremes_match_sliding_window(spark, days):
    rng = random.Random(days)
    series = {
        START_DATE + timedelta(n): rng.random()
        for n in sorted(rng.sample(range(900), 400))
    }
    df = create_local_df(
        spark,
        schema(key=STRING, day=DATE, value=DOUBLE),
        [("a", *item) for item in series.items()],
    )
    expected = []
    for day in series:
        window = [
            value
            for other_day, value in series.items()
            if 0 < (day - other_day).days <= days
        ]
        expected.append(
            (day, len(window), max(window, default=None), min(window, default=None))
        )
    actual_df = compute_trailing_extremes(df, "key", "day", "value", days)
    assert to_sorted_tuples(actual_df, "day", "count", "high", "low") == expected


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1250, node) for node in range(1000, 1500)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)
    ]
    components: dict[int, set[int]] = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    edges_df = create_local_df(spark, schema(a=INT, b=INT), edges)
    assert to_sorted_tuples(connected_components(edges_df, "a", "b")) == expected


@pytest.mark.parametrize("scope", [(), ("shelf",)])
def test_incremental_scd2_history_matches_full_rebuild(spark, scope):
    rng = random.Random(3)
    snapshots_df = create_local_df(
        spark,
        schema(shelf=INT, item=INT, at=INT, value=STRING),
        [
            (shelf, item, time, rng.choice(["x", "x", "y", None]))
            for shelf in range(3)
            for time in rng.sample(range(9), 5)
            for item in rng.sample(range(8), 6)
        ],
    )
    spec = Scd2Spec(["shelf", "item"], "at", ["value"], scope)
    rebuilt_df = spec.versions(snapshots_df, snapshots_df).drop("observations")
    history_df = rebuilt_df.limit(0)
    for start, end in [(0, 2), (3, 3), (4, 8), (9, 9)]:
        batch_df = snapshots_df.filter(col("at").between(start, end))
        history_df = checkpoint_rows(spec.advance(history_df, batch_df, batch_df))
    assert to_sorted_tuples(history_df) == to_sorted_tuples(rebuilt_df)


def test_nulls_fail_only_not_null_check_and_duplicates_count_once(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 0.5),
        (" ", float("nan")),
        (None, None),
        (None, 2.5),
    ]
    df = create_local_df(spark, schema(code=STRING, size=DOUBLE), rows)
    quality_checks = [
        checks.not_null("code"),
        checks.not_empty("code"),
        checks.accepted_values("code", ["A", " "]),
        checks.unique("code"),
        checks.between("size", 1, 2),
    ]
    assert dict(
        to_sorted_tuples(
            checks.count_failures(df, quality_checks), "check_name", "failures"
        )
    ) == {
        "not_null": 2,
        "not_empty": 1,
        "accepted_values": 3,
        "unique": 1,
        "between": 3,
    }
    parent_df = df.filter("code IS DISTINCT FROM 'a'")
    assert to_sorted_tuples(checks.find_orphan_keys(df, parent_df, "code")) == [
        ("a", 3)
    ]


def test_freshness_status_changes_only_after_threshold_is_exceeded(spark):
    loaded_at = at("2024-01-01")
    df = create_local_df(spark, schema(loaded=TIMESTAMP), [[loaded_at]])
    as_of_times = [
        loaded_at + timedelta(days, microseconds=micros)
        for days in (-1, 1, 3)
        for micros in (0, 1)
    ]
    freshness_df = checks.freshness(
        df, "loaded", as_of_times, timedelta(1), timedelta(3)
    )
    statuses = [
        status for _, status in to_sorted_tuples(freshness_df, "as_of", "status")
    ]
    assert statuses == ["pass", "pass", "pass", "warn", "warn", "error"]
