"""Tests for shuffle volume when a merge or check has too many keys to broadcast."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, md5, when

from closebook.functions.dates import weekdays_between
from closebook.operators import checks, joins
from closebook.operators.sieve import BloomFilter, bloom_semi_join
from closebook.plans.prices import build_daily_fact
from closebook.warehouse.fact import rebuild_fact, restate_fact
from closebook.warehouse.layout import Warehouse
from tests.building import day, make_price, make_raw_df
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.shuffles import collect_executed_plan_nodes, shuffled_while_writing


def count_shuffle_records(df, column):
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


@pytest.mark.parametrize("limit", [0, 4, 8, 100_000])
def test_bloom_filter_splits_all_rows_without_false_negatives(spark, limit):
    df = spark.range(3000).withColumn("key", expr("string(nullif(id % 1000, 7))"))
    keys_df = spark.range(200).select(expr("string(nullif(id * 5, 10))").alias("key"))
    with patch.object(joins, "BROADCAST_ROW_LIMIT", limit):
        bloom_filter = BloomFilter(keys_df, ["key"], 200)
    assert to_sorted_tuples(
        bloom_filter.candidates(df).union(bloom_filter.others(df))
    ) == to_sorted_tuples(df)
    assert bloom_filter.others(df).join(keys_df, "key").isEmpty()


def test_bloom_semi_join_filters_unmatched_rows_before_shuffle(spark):
    df = spark.range(20_000).withColumn("value", col("id") * 2)
    keys_df = spark.range(0, 20_000, 40).hint("merge")
    with patch.object(joins, "BROADCAST_ROW_LIMIT", 100):
        matched_df = bloom_semi_join(df, keys_df, ["id"], 500)
    assert 500 <= count_shuffle_records(matched_df, "value") < 550
    assert to_sorted_tuples(matched_df) == [(i, 2 * i) for i in range(0, 20_000, 40)]


def test_large_restatement_shuffles_few_unchanged_rows(spark, tmp_path):
    symbols = [f"S{i:03}" for i in range(100)]
    days = weekdays_between(day("2024-01-01"), day("2024-02-29"))
    raw_df = make_raw_df(
        spark, [make_price(symbol, d, float(d.day)) for symbol in symbols for d in days]
    )
    corrections_df = make_raw_df(
        spark, [make_price(s, "2024-01-31", 99.0, run="2024-03-01") for s in symbols]
    )
    fact = Warehouse(spark, str(tmp_path)).fact
    rebuild_fact(fact, raw_df)
    with (
        patch.object(joins, "BROADCAST_ROW_LIMIT", 50),
        shuffled_while_writing("intraday_range") as shuffle_counts,
    ):
        restate_fact(fact, corrections_df)
    assert 200 <= sum(shuffle_counts) < 450
    assert_results_equal(fact.read(), build_daily_fact(raw_df.union(corrections_df)))


def test_uniqueness_check_shuffles_only_candidate_duplicates(spark):
    key = when(col("id") < 5003, md5((col("id") % 5000).cast("string")))
    df = spark.range(5010).select(
        key.alias("key"), (col("id") >= 5000).alias("is_late")
    )
    failures_df = checks.count_failures(df, [checks.unique("key")], ["is_late"])
    assert count_shuffle_records(failures_df, "key") < 10
    assert to_sorted_tuples(failures_df, "is_late", "failures") == [(True, 3)]
