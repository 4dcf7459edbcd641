"""Tests for SCD Type 2 histories against hand-computed results, and their upstream quality gate."""

import os

import pytest
from pyspark.sql.functions import col, lit

from closebook import schemas
from closebook.plans.prices import get_current_prices, enriched_prices, staged_prices
from closebook.plans.stocks import with_classification
from closebook.sources.inputs import Inputs
from closebook.warehouse.histories import LateSnapshotError
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.models import build_models, full_refresh
from closebook.warehouse.snapshots import snapshot_extracts
from closebook.warehouse.views import get_layer_sizes
from tests.building import (
    at,
    make_extract_lines,
    list_parquet_files,
    make_df,
    make_price,
    make_raw_df,
)
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.shuffles import shuffled_while_writing
from tests.stopping import Stop, fail_after_moves

JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"
EXTRACTS = make_extract_lines(
    *[(JAN, "AAA", "Tech"), (JAN, "BBB", None), (JAN, "CCC", "Auto")],
    *[
        (FEB, "AAA", "Food"),
        (FEB, " aaa", "Tech"),
        (FEB, "BBB", "Bank"),
        (FEB, "DDD", None),
    ],
    *[
        (MAR, "AAA", "Energy"),
        (MAR, "BBB", "Bank"),
        (MAR, "CCC", "Auto"),
        (MAR, "DDD", None),
    ],
)
EXPECTED_VERSIONS = [
    ("AAA", at(JAN), at(MAR), "Tech"),
    ("AAA", at(MAR), None, "Energy"),
    ("BBB", at(JAN), at(FEB), None),
    ("BBB", at(FEB), None, "Bank"),
    ("CCC", at(JAN), at(FEB), "Auto"),
    ("CCC", at(MAR), None, "Auto"),
    ("DDD", at(FEB), None, None),
]


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds warehouses from raw rows, all sharing one relative root path."""
    return lambda *raw_rows: Warehouse(
        spark, os.path.relpath(tmp_path), make_raw_df(spark, raw_rows)
    )


def test_incremental_snapshots_tolerate_interruptions_and_replays(spark, warehouse_of):
    warehouse = warehouse_of()
    extracts_df = make_df(spark, schemas.STOCK_EXTRACTS, EXTRACTS)
    for snapshot_date in (JAN, FEB, MAR):
        batch_df = extracts_df.filter(col("snapshot_at") == at(snapshot_date))
        with pytest.raises(Stop), fail_after_moves(1):
            snapshot_extracts(warehouse.classification_history, batch_df)
        snapshot_extracts(warehouse.classification_history, batch_df)
    snapshot_extracts(warehouse.classification_history, extracts_df)

    history_df = warehouse.classification_history.read()
    assert (
        to_sorted_tuples(history_df, "symbol", "valid_from", "valid_to", "sector")
        == EXPECTED_VERSIONS
    )
    assert history_df.select("scd_id").distinct().count() == len(EXPECTED_VERSIONS)

    days = ["2023-12-29", "2024-01-31", FEB, MAR]
    prices_df = get_current_prices(
        make_raw_df(spark, [make_price("CCC", day, 1.0) for day in days])
    )
    classified_rows = to_sorted_tuples(
        with_classification(prices_df, history_df), "price_date", "sector"
    )
    assert [sector for _, sector in classified_rows] == [None, "Auto", None, "Auto"]


def test_late_extract_is_rejected_alone_but_applied_in_full_replay(spark, warehouse_of):
    lines = make_extract_lines(
        (JAN, "AAA", "Tech"), (MAR, "AAA", "Tech"), (FEB, "AAA", "Food")
    )
    jan_df, mar_df, feb_df = (
        make_df(spark, schemas.STOCK_EXTRACTS, [line]) for line in lines
    )
    history = warehouse_of().classification_history
    snapshot_extracts(history, jan_df)
    files = [list_parquet_files(table.path) for table in (history.open, history.closed)]
    snapshot_extracts(history, mar_df)
    with pytest.raises(LateSnapshotError, match=FEB):
        snapshot_extracts(history, feb_df)
    assert [
        list_parquet_files(table.path) for table in (history.open, history.closed)
    ] == files

    snapshot_extracts(history, make_df(spark, schemas.STOCK_EXTRACTS, lines))
    assert to_sorted_tuples(history.read(), "valid_from", "valid_to", "sector") == [
        (at(JAN), at(FEB), "Tech"),
        (at(FEB), at(MAR), "Food"),
        (at(MAR), None, "Tech"),
    ]


def test_failed_check_blocks_snapshot_until_invalid_rows_are_quarantined(warehouse_of):
    assert full_refresh(warehouse_of(make_price("GONE", JAN, 1.0)), at(JAN)).passed

    warehouse = warehouse_of(
        make_price("NEW", FEB, 1.0), make_price(" bad ", FEB, 0.0, series=" EQ")
    )
    assert not full_refresh(warehouse, at(FEB)).passed
    assert to_sorted_tuples(warehouse.fact.read(), "symbol") == [("BAD",), ("NEW",)]
    assert to_sorted_tuples(warehouse.history.read(), "symbol", "valid_to") == [
        ("GONE", None)
    ]

    assert full_refresh(warehouse, at(MAR), quarantine=True).passed
    history = to_sorted_tuples(
        warehouse.history.read(), "symbol", "valid_from", "valid_to"
    )
    assert history == [("GONE", at(JAN), at(MAR)), ("NEW", at(MAR), None)]
    quarantined_rows = to_sorted_tuples(
        warehouse.quarantine.read(), "symbol", "series", "check_name"
    )
    assert quarantined_rows == [(" bad ", " EQ", "between")]

    results_df = warehouse.check_results.read()
    assert results_df.count() == 60
    failures = to_sorted_tuples(
        results_df.filter("status = 'fail'"), "checked_at", "check_name", "failures"
    )
    assert failures == [(at(FEB), "between", 1)]


def test_models_remain_queryable_by_name_across_rebuilds(spark, warehouse_of):
    warehouse = warehouse_of(make_price("AAA", JAN, 1.0))
    build_models(warehouse, "rebuilt", at(JAN))
    sizes = to_sorted_tuples(get_layer_sizes(spark, "rebuilt"))
    files = list_parquet_files(warehouse.fact.path)

    build_models(warehouse, "rebuilt", at(FEB))
    assert to_sorted_tuples(get_layer_sizes(spark, "rebuilt")) == sizes
    assert list_parquet_files(warehouse.fact.path) == files
    assert to_sorted_tuples(spark.table("rebuilt.stocks"), "created_at") == [(at(FEB),)]

    build_models(
        warehouse_of(make_price("AAA", JAN, 1.0), make_price("AAA", MAR, 2.0)),
        "rebuilt",
        at(MAR),
    )
    assert to_sorted_tuples(
        spark.sql("SELECT max(daily_return_pct) FROM rebuilt.daily_prices")
    ) == [(100.0,)]


def test_views_reflect_their_own_raw_table_across_sessions(spark, awkward, tmp_path):
    raw_df = Inputs(spark, awkward).raw_prices
    growing_warehouse = Warehouse(spark, str(tmp_path / "growing"))
    other_warehouse = Warehouse(
        spark,
        str(tmp_path / "other"),
        make_raw_df(spark, [make_price("AAA", JAN, 1.0)]),
    )
    build_models(growing_warehouse, "growing", at(JAN))
    build_models(other_warehouse, "other", at(JAN))
    new_session = spark.newSession()
    assert (
        to_sorted_tuples(get_layer_sizes(new_session, "growing"), "row_count")
        == [(0,)] * 5
    )

    growing_warehouse.raw.append(
        raw_df.withColumns({"load_id": lit("later"), "folder_symbol": lit("")})
    )
    assert_results_equal(
        new_session.table("growing.staged_prices"), staged_prices(raw_df)
    )
    assert_results_equal(
        new_session.table("growing.enriched_prices"),
        enriched_prices(get_current_prices(raw_df)),
    )
    assert new_session.table("growing.daily_prices").isEmpty()
    assert (
        to_sorted_tuples(get_layer_sizes(new_session, "other"), "row_count")
        == [(1,)] * 5
    )


def test_full_refresh_shuffles_prices_once(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            make_price("A", JAN, 1.0),
            make_price("A", FEB, 0.0),
            make_price("A", MAR, 2.0),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path), raw_df)
    with shuffled_while_writing("open_price") as shuffle_counts:
        assert full_refresh(warehouse, at(MAR), quarantine=True).passed
    assert len(shuffle_counts) == 1
    actual = to_sorted_tuples(warehouse.fact.read(), "close_price", "prev_close_price")
    assert actual == [(1.0, None), (2.0, 1.0)]
