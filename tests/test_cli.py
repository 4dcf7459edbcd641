"""End-to-end tests that run CLI commands in sequence against the same directories."""

import json

import pytest

from closebook import schemas
from closebook.cli import main
from closebook.sources.files import count_files_by_partition
from closebook.warehouse.layout import Warehouse
from tests.building import make_extract_lines, make_df, write_inputs
from tests.comparing import to_sorted_tuples
from tests.small_feed import (
    HISTORICAL_PRICES,
    FRIDAY,
    INDEX_PAYLOADS,
    MONDAY,
    PRICE_PAYLOADS,
)


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(
        tmp_path,
        raw_prices=HISTORICAL_PRICES,
        index_payloads=INDEX_PAYLOADS,
        price_payloads=PRICE_PAYLOADS,
        stock_extracts=make_extract_lines((FRIDAY, "AAA", "Energy")),
    )


@pytest.fixture
def run(spark, capsys, inputs):
    def run_command(*args):
        exit_code = main([*args, "--root", f"{inputs}/root"])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    assert run_command("adopt", "--inputs", inputs) == (0, [])
    return run_command


def test_workflow_from_dry_run_to_compaction(spark, inputs, run):
    friday_args = ("--inputs", inputs, "--run-date", FRIDAY)
    exit_code, (summary,) = run("ingest", *friday_args, "--dry-run")
    assert (exit_code, summary["rows_read"], summary["rows_written"]) == (0, 2, 0)
    assert run("load") == (0, [])
    assert run("ingest", *friday_args)[0] == 0
    assert [load["rows"] for load in run("load")[1]] == [2]
    assert run("refresh", *friday_args)[0] == 0
    assert (
        run("backfill", "--inputs", inputs, "--first", FRIDAY, "--last", MONDAY)[0] == 0
    )
    assert run("classify", "--inputs", inputs)[0] == 0
    assert run("compact")[0] == 0
    assert run("load") == (0, [])
    exit_code, superseded_writes = run("superseded")
    assert "daily_prices" in {
        write["table"] for write in superseded_writes if write["safe_to_expire"]
    }

    warehouse = Warehouse(spark, f"{inputs}/root/warehouse")
    assert to_sorted_tuples(warehouse.fact.read(), "close_price") == [
        (2.0,),
        (8.0,),
        (12.0,),
        (24.0,),
    ]
    for table in (warehouse.fact, warehouse.loaded_files):
        assert to_sorted_tuples(count_files_by_partition(table), "files") == [(1,)]
    dimension_rows = to_sorted_tuples(
        warehouse.described_dimension.read(), "symbol", "sector"
    )
    assert dimension_rows == [("AAA", "Energy"), ("NEW", None)]
    assert run("reprocess") == (0, [{"difference": "missing", "count": 1}])


def test_unknown_index_and_stale_table_exit_with_error(inputs, run):
    for command in ("ingest", "refresh"):
        exit_code, (summary,) = run(
            command, "--inputs", inputs, "--run-date", FRIDAY, "--index", "ODD"
        )
        assert (exit_code, summary["status"]) == (1, "failed")
    exit_code, (freshness,) = run("freshness")
    assert (exit_code, freshness["status"]) == (1, "error")


def test_follow_streams_payloads_into_raw_table(spark, inputs, run):
    landing_dir = f"{inputs}/landing"
    for payload in PRICE_PAYLOADS[:2]:
        payload_df = make_df(spark, schemas.PRICE_PAYLOADS, [payload])
        payload_df.write.mode("append").parquet(f"{landing_dir}/price_payloads.parquet")
        for stream in ("ingest", "load"):
            assert run("follow", stream, "--inputs", landing_dir) == (0, [])
    raw_df = Warehouse(spark, f"{inputs}/root/warehouse").raw.read()
    assert to_sorted_tuples(raw_df, "close_px") == [(8.0,), (12.0,), (16.0,)]


def test_runs_query_by_name(spark, inputs):
    assert (
        main(
            [
                "query",
                "distinct_symbols",
                "--inputs",
                inputs,
                "--output",
                f"{inputs}/out",
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(f"{inputs}/out")) == [("AAA",)]
