"""Tests for loading lake files into the raw table and compacting the lake."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook import schemas
from closebook.sources.files import compact
from closebook.sources.inputs import Inputs
from closebook.sources.tables import Table
from closebook.streaming.prices import load_continuously
from closebook.streaming.sinks import process_available
from closebook.warehouse import queries
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.loading import get_load_history, load_lake
from tests.building import day, list_parquet_files, unreadable
from tests.comparing import assert_results_equal, run_sql_spec, to_sorted_tuples


@pytest.fixture
def lake(spark, tmp_path):
    return Table(spark, str(tmp_path), "the lake", schemas.RAW_PRICES, ["run_date"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["bulk", "stream"])
def load(request, lake, warehouse):
    if request.param == "bulk":
        return lambda: load_lake(warehouse, lake)
    return lambda: process_available(load_continuously(lake, warehouse))


def write_landing_file(lake, name, run_date="2024-01-02", **columns):
    partition_dir = Path(lake.path, f"run_date={run_date}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), partition_dir / f"{name}.parquet")


def symbols(warehouse):
    return [symbol for (symbol,) in to_sorted_tuples(warehouse.raw.read(), "symbol")]


def test_loads_each_file_once_preserving_duplicates_and_nulls(lake, warehouse, load):
    write_landing_file(lake, "first", symbol=["A", "A", None])
    load()
    write_landing_file(lake, "second", symbol=["A"])
    load()
    load()
    assert symbols(warehouse) == [None, "A", "A", "A"]
    assert to_sorted_tuples(get_load_history(warehouse), "files", "rows") == [
        (1, 1),
        (1, 3),
    ]
    assert len(list_parquet_files(lake.path)) == 2


def test_columns_match_by_name_ignoring_case(lake, warehouse, load):
    write_landing_file(lake, "reshaped", note=["extra"], CLOSE_PX=[2.5], Symbol=["A"])
    load()
    assert to_sorted_tuples(warehouse.raw.read(), "symbol", "close_px", "vwap") == [
        ("A", 2.5, None)
    ]


def test_invalid_file_aborts_load_until_fixed(lake, warehouse):
    write_landing_file(lake, "sound", symbol=["A"], close_px=[1.0])
    write_landing_file(lake, "spoiled", "2024-01-03", symbol=["B"], close_px=["bad"])
    with pytest.raises(Exception, match="close_px"):
        load_lake(warehouse, lake)
    assert symbols(warehouse) == []
    write_landing_file(lake, "spoiled", "2024-01-03", symbol=["B"], close_px=[2.0])
    load_lake(warehouse, lake)
    assert symbols(warehouse) == ["A", "B"]


def test_incremental_load_skips_already_loaded_file_in_partition(lake, warehouse):
    write_landing_file(lake, "first", symbol=["A"])
    (first_file,) = Path(lake.path).rglob("first.parquet")
    os.utime(first_file, (1000, 1000))
    load_lake(warehouse, lake)
    with unreadable(lake.path):
        write_landing_file(lake, "second", symbol=["B"])
        load_lake(warehouse, lake)
    assert symbols(warehouse) == ["A", "B"]


def test_load_filters_by_run_date(lake, warehouse):
    write_landing_file(lake, "data", symbol=["A"])
    write_landing_file(lake, "data", "2024-01-03", symbol=["B"])
    load_lake(warehouse, lake, [day("2024-01-03")])
    assert symbols(warehouse) == ["B"]


def test_loads_only_new_rows_from_compacted_partition(lake, warehouse, load):
    write_landing_file(lake, "first", symbol=["A", "A"])
    load()
    write_landing_file(lake, "second", symbol=["A", "B"])
    compact(lake)
    load()
    assert symbols(warehouse) == ["A", "A", "A", "B"]


def test_skips_compacted_files_whose_sources_were_loaded(lake, warehouse, load):
    for name in ("first", "second", "third"):
        write_landing_file(lake, name, symbol=["A"])
        load()
        compact(lake)
        with unreadable(lake.path, warehouse.raw.path):
            load()
    assert symbols(warehouse) == ["A", "A", "A"]

    lake.overwrite(lake.read().union(lake.read().limit(1).replace("A", "B")))
    load()
    assert symbols(warehouse) == ["A", "A", "A", "B"]


def test_alternating_bulk_and_streaming_loads_do_not_duplicate_rows(lake, warehouse):
    write_landing_file(lake, "first", symbol=["A"])
    load_lake(warehouse, lake)
    write_landing_file(lake, "second", symbol=["B"])
    process_available(load_continuously(lake, warehouse))
    load_lake(warehouse, lake)
    assert symbols(warehouse) == ["A", "B"]


@pytest.mark.parametrize("inputs", ["market", "empty"])
def test_bulk_load_reports_counts_per_incremental_load(request, spark, inputs):
    folder = request.getfixturevalue(inputs)
    report = queries.bulk_load(spark, folder).toArrow()
    assert_results_equal(
        report.drop_columns("files_loaded"), run_sql_spec("rows_per_load", folder)
    )
    assert all(file_count >= 1 for file_count in report["files_loaded"].to_pylist())


def test_full_load_summary_reports_file_and_row_counts(spark, market):
    raw_df = Inputs(spark, market).raw_prices
    file_count, row_count = queries.load_summary(spark, market).first()
    assert row_count == raw_df.count()
    assert file_count >= raw_df.select("run_date").distinct().count()


@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_compacts_lake_to_one_file_per_partition(request, spark, inputs):
    folder = request.getfixturevalue(inputs)
    report = queries.compact_lake(spark, folder).toArrow()
    assert_results_equal(
        report.drop_columns(["files_before", "files_after"]),
        run_sql_spec("rows_per_folder", folder),
    )
    for row in report.to_pylist():
        assert row["files_after"] == 1
        assert (row["files_before"] > 1) == (row["row_count"] > 1)
