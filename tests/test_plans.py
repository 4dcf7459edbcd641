"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from closebook.catalog import named_queries
from closebook.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, skew_join
from tests.building import settings

WINDOWED_BY_SYMBOL = [
    "enrich_prices",
    "max_drawdown",
    "moving_average_signals",
    "period_bars",
    "price_anomaly_scores",
    "reconcile_prev_close",
    "rolling_52_week_flags",
    "rolling_volatility",
    "split_adjusted_prices",
    "trailing_returns",
    "volume_spikes",
]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(spark, market, capsys):
    """Return a function that renders the physical plan of a DataFrame or named query, root first."""

    def explain(query):
        if isinstance(query, str):
            query = named_queries()[query](spark, market)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", WINDOWED_BY_SYMBOL)
def test_partial_deduplication_precedes_first_of_two_shuffles(plan_of, name):
    plan = plan_of(name)
    _, symbol_exchange, dedup_exchange = plan.split("Exchange hashpartitioning")
    assert symbol_exchange.startswith("(symbol")
    assert re.match(
        r"\(symbol#\d+, price_date#\d+, \d+\)[^\n]*\n[^\n]*Limit[^\n]*Partial",
        dedup_exchange,
    )
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_scan_prunes_unused_columns(plan_of):
    plan = plan_of("max_drawdown")
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {
        "symbol",
        "series",
        "trade_date",
        "close_px",
        "ingested_at",
        "run_id",
        "run_date",
    }
    assert "IsNotNull(close_px)" in plan


def test_top_movers_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit \[price_date.*, 10, Partial", plan_of("top_movers")
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("map_raw_records", 0),
        ("dedup_keep_first", 0),
        ("index_constituents", 1),
        ("index_quotes", 1),
        ("run_log_report", 2),
    ],
)
def test_payload_body_is_parsed_once(plan_of, name, shuffles):
    """The index level parse is excluded because it reads only the small metadata field."""
    plan = plan_of(name)
    parse_count = plan.count("from_json(") - plan.count("from_json(StructField(last,")
    assert (parse_count, plan.count("Exchange")) == (1, shuffles)


def test_skew_join_splits_hot_key_despite_aggregations_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 300_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    scaled_down_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, scaled_down_conf):
        joined_df = skew_join(skewed_df, counts_df, ["key"], "left")
        totals_df = joined_df.groupBy("key").agg(
            F.max("text").alias("text"), F.max("count").alias("size")
        )
        totals_df = totals_df.agg(F.sum("size"), F.max("text"))
        assert totals_df.collect()[0][0] == 300_000
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("count", [BROADCAST_ROW_LIMIT, BROADCAST_ROW_LIMIT + 1])
def test_broadcast_if_small_respects_row_limit(spark, plan_of, count):
    joined_df = spark.range(10**9).join(
        broadcast_if_small(spark.range(count), count), "id"
    )
    assert ("BroadcastExchange" in plan_of(joined_df)) == (count == BROADCAST_ROW_LIMIT)
