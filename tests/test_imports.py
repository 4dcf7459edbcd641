"""Tests for importing raw fetcher files as input tables, using synthetic responses."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.cli import main
from closebook.ingest.job import ingest
from closebook.ingest.lake import Lake
from closebook.schemas import BINARY, DOUBLE, STRING, schema
from closebook.sources.files import FileSelection
from closebook.sources.imports import SymbolLake, import_responses
from closebook.sources.inputs import Inputs
from closebook.sources.literals import create_local_df
from closebook.sources.small_files import parse_parquet_files
from closebook.warehouse.fact import read_fact_with_lineage
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.loading import import_lake
from tests.building import at, day, record
from tests.comparing import to_sorted_tuples

RUN_DATE = "2024-01-15"


def prepare_file_path(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    return path


def test_ingests_imported_responses(spark, tmp_path):
    members = [{"priority": 0, "symbol": symbol} for symbol in ("M&M+ 5%", "CUT")]
    metadata_suffix = ";fetched_at=1000000;http_status=429;run_id=first"
    responses = {
        f"indexes/run_date={RUN_DATE}/index=TOP 50/1.json": json.dumps(
            {"data": members}, indent=2
        ),
        f"prices/run_date={RUN_DATE}/symbol=M&M+ 5%/9{metadata_suffix}.json": "<html>busy</html>",
        f"prices/run_date={RUN_DATE}/symbol=M&M+ 5%/10.json": json.dumps(
            {"data": [record("M", RUN_DATE, 2)]}
        ),
        f"prices/run_date={RUN_DATE}/symbol=CUT/11.json": '{"data": [{"CH_SY',
    }
    for path, body in responses.items():
        prepare_file_path(tmp_path / path).write_text(body)
    for _ in range(2):
        import_responses(spark, str(tmp_path), str(tmp_path / "inputs"), "by-hand")
    payloads = Inputs(spark, str(tmp_path / "inputs")).payloads
    requests = to_sorted_tuples(payloads.prices, "payload_id", "http_status", "run_id")
    assert requests == [(9, 429, "first"), (10, 200, "by-hand"), (11, 200, "by-hand")]
    assert to_sorted_tuples(payloads.prices, "fetched_at")[0] == (
        at("1970-01-01T00:00:01"),
    )

    lake = Lake(spark, str(tmp_path / "lake"))
    ingest(lake, payloads, [day(RUN_DATE)], "TOP 50")
    stored_rows = to_sorted_tuples(
        lake.prices.read(), "requested_symbol", "close_px", "run_id"
    )
    assert stored_rows == [("M&M+ 5%", 2.0, "by-hand")]
    assert to_sorted_tuples(lake.quarantine.read(), "payload_id", "outcome") == [
        (11, "unreadable")
    ]


def test_missing_partition_directory_error_names_response_file(spark, tmp_path):
    prepare_file_path(tmp_path / "indexes/index=A/1.json").write_text("{}")
    with pytest.raises(Exception, match="1.json lacks a folder run_date="):
        import_responses(spark, str(tmp_path), str(tmp_path / "inputs"), "by-hand")


def test_imports_symbol_partitioned_lake_into_fact_table(spark, tmp_path):
    def write_partition(run_date, symbol, close):
        columns = {"Symbol": [" m&m"], "series": ["EQ"], "date": [day("2024-01-12")]}
        path = prepare_file_path(
            tmp_path / f"lake/price_date={run_date}/symbol={symbol}/data.parquet"
        )
        pq.write_table(pa.table({**columns, "close": [close], "52w_high": [9.0]}), path)

    write_partition(RUN_DATE, "M&M", 2.0)
    write_partition(RUN_DATE, "M&M+ 5%", 3.0)
    write_partition("2024-01-16", "M&M", "made-up damage")
    lake_path = str(tmp_path / "lake")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="close"):
        import_lake(warehouse, lake_path)
    assert not warehouse.raw.exists()

    for _ in range(2):
        assert (
            main(
                [
                    "import-lake",
                    lake_path,
                    "--root",
                    str(tmp_path),
                    "--run-date",
                    RUN_DATE,
                ]
            )
            == 0
        )
    assert (
        to_sorted_tuples(warehouse.raw.read(), "high_52w", "turnover")
        == [(9.0, None)] * 2
    )
    columns = (
        "symbol",
        "price_date",
        "close_price",
        "run_date",
        "folder_symbol",
        "file_symbol",
    )
    actual = to_sorted_tuples(read_fact_with_lineage(warehouse), *columns)
    assert actual == [("M&M", day("2024-01-12"), 3.0, day(RUN_DATE), "M&M+ 5%", " m&m")]


def test_lists_and_reads_mixed_schema_files_on_executors(spark, tmp_path):
    columns_by_symbol = {
        "A": {
            "close": [1.0, 2.0],
            "volume": pa.array([3, 4], pa.int32()),
            "note": ["x", "y"],
        },
        "B": {
            "CLOSE": pa.array([5.5], "float"),
            "symbol": pa.array(["b"]).dictionary_encode(),
        },
        "C": {"close": pa.array([], pa.float64())},
    }
    for symbol, columns in columns_by_symbol.items():
        pq.write_table(
            pa.table(columns),
            prepare_file_path(tmp_path / f"price_date={RUN_DATE}/symbol={symbol}/1"),
        )
    lake = SymbolLake(spark, str(tmp_path))
    df = lake.rows_of(FileSelection(lake.files()))
    assert lake.files().inputFiles() == df.inputFiles() == []
    actual = to_sorted_tuples(df, "folder_symbol", "symbol", "close_px", "volume")
    assert actual == [("A", None, 1.0, 3), ("A", None, 2.0, 4), ("B", "b", 5.5, None)]

    prepare_file_path(tmp_path / f"price_date={RUN_DATE}/symbol=D/1").write_text(
        "made-up damage"
    )
    with pytest.raises(Exception, match="could not read .*symbol=D"):
        lake.rows_of(FileSelection(lake.files())).collect()


def test_propagates_file_metadata_to_rows_across_schemas(spark):
    def make_file_row(label, **columns):
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), buffer)
        return f"/{label}", buffer.getvalue().to_pybytes(), label

    files = [
        make_file_row("a", close=[1.0, 2.0]),
        make_file_row("b", close=pa.array([], pa.float64())),
        make_file_row("c", CLOSE=[3.0]),
        make_file_row("d", close=[4.0]),
    ]
    files_df = create_local_df(
        spark, schema(file_path=STRING, content=BINARY, label=STRING), files
    )
    df = parse_parquet_files(files_df.coalesce(1), schema(close=DOUBLE))
    assert to_sorted_tuples(df, "label", "close") == [
        ("a", 1.0),
        ("a", 2.0),
        ("c", 3.0),
        ("d", 4.0),
    ]


def test_file_outside_symbol_partition_fails_unless_empty(spark, tmp_path):
    def write_and_read(closes):
        table = pa.table({"close": pa.array(closes, pa.float64())})
        pq.write_table(
            table, prepare_file_path(tmp_path / f"price_date={RUN_DATE}/stray")
        )
        lake = SymbolLake(spark, str(tmp_path))
        return lake.rows_of(FileSelection(lake.files())).collect()

    assert write_and_read([]) == []
    with pytest.raises(Exception, match="stray lacks a folder symbol="):
        write_and_read([1.0])
