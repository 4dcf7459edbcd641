"""Tests for the ingest job on a small set of payloads. The invalid payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from closebook import schemas
from closebook.ingest import queries
from closebook.ingest.job import ingest
from closebook.ingest.lake import Lake
from closebook.ingest.records import NUMBER_KEYS, extract_typed_records
from closebook.ingest.verdicts import validate_payloads, lake_rows
from closebook.quality.drift import profile_payload_keys
from tests.building import (
    day,
    list_parquet_files,
    make_df,
    make_index_payload,
    make_payloads,
    make_price_payload,
    record,
    write_inputs,
)
from tests.comparing import assert_results_equal, run_sql_spec, to_sorted_tuples
from tests.stopping import Stop, stop_at_table

RUN_DATE = "2024-04-01"
INDEX_PAYLOADS = [
    make_index_payload(
        1, RUN_DATE, "MAIN", ["GOOD", "GOOD", "BAD", "BUSY", "QUIET", "ABSENT"]
    ),
    make_index_payload(2, RUN_DATE, "SIDE", ["GOOD", "OTHER"]),
    make_index_payload(3, RUN_DATE, "HOLLOW", []),
    make_index_payload(4, "2024-04-02", "MAIN", ["GOOD"]),
]
PRICE_PAYLOADS = [
    make_price_payload(
        1,
        RUN_DATE,
        "GOOD",
        [
            record("GOOD", RUN_DATE, "10"),
            record("GOOD", "2024-03-28", "9"),
            record("GOOD", RUN_DATE, "11"),
        ],
    ),
    make_price_payload(
        2,
        RUN_DATE,
        "BAD",
        [record("BAD", RUN_DATE, "5"), record("BAD", "2024-03-28", "-")],
    ),
    make_price_payload(3, RUN_DATE, "BUSY", [record("BUSY", RUN_DATE, "5")]),
    make_price_payload(4, RUN_DATE, "BUSY", None, http_status=429),
    make_price_payload(5, RUN_DATE, "QUIET", []),
    make_price_payload(6, RUN_DATE, "OTHER", [record("OTHER", RUN_DATE, "7")]),
    make_price_payload(7, "2024-04-02", "GOOD", [record("GOOD", "2024-04-02", "12")]),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def payloads(spark):
    return make_payloads(spark, INDEX_PAYLOADS, PRICE_PAYLOADS)


def read_close_prices(lake):
    return to_sorted_tuples(lake.prices.read(), "symbol", "close_px")


def test_maps_every_record_key_to_its_column(spark):
    numeric_fields = {key: str(i) for i, key in enumerate(NUMBER_KEYS.values())}
    payload = make_price_payload(
        1, RUN_DATE, "A", [{**record("A", RUN_DATE, None), **numeric_fields}]
    )
    (row,) = to_sorted_tuples(
        extract_typed_records(make_df(spark, schemas.PRICE_PAYLOADS, [payload]))
    )
    assert row == (
        1,
        0,
        "A",
        "EQ",
        day(RUN_DATE),
        *range(14),
        payload["fetched_at"],
        payload["run_id"],
    )


def test_deduplicates_across_entire_large_payload(spark):
    records = [record(f"S{i % 20_000}", RUN_DATE, str(i)) for i in range(60_000)]
    payload_df = make_df(
        spark, schemas.PRICE_PAYLOADS, [make_price_payload(1, RUN_DATE, "A", records)]
    )
    deduped_df = lake_rows(
        validate_payloads(payload_df.repartition(1)).filter("outcome = 'accepted'")
    )
    assert to_sorted_tuples(deduped_df.agg(count("*"), F.max("close_px"))) == [
        (20_000, 19_999.0)
    ]


def test_duplicate_json_key_counts_once_with_last_value(spark):
    payload = make_price_payload(
        1, RUN_DATE, "A", '{"data": [{"VWAP": "1", "x": 1, "VWAP": "-"}, {}]}'
    )
    profile_df = profile_payload_keys(make_df(spark, schemas.PRICE_PAYLOADS, [payload]))
    actual = to_sorted_tuples(
        profile_df,
        "record_key",
        "records_with_key",
        "blank_values",
        "coverage",
        "is_known",
    )
    assert actual == [("VWAP", 1, 1, 0.5, True), ("x", 1, 0, 0.5, False)]


def test_run_stores_valid_rows_and_quarantines_failures(lake, payloads):
    run = ingest(lake, payloads, [day(RUN_DATE)], "MAIN")

    assert read_close_prices(lake) == [("GOOD", 9.0), ("GOOD", 10.0)]
    reasons = dict(
        to_sorted_tuples(lake.quarantine.read(), "requested_symbol", "reason")
    )
    assert reasons.keys() == {"ABSENT", "BAD", "BUSY"}
    assert "1 of 2" in reasons["BAD"]
    assert "429" in reasons["BUSY"]

    ((symbol, is_done, location),) = to_sorted_tuples(
        lake.progress(), "symbol", "is_done", "lake_path"
    )
    assert (symbol, is_done) == ("GOOD", True)
    (file,) = Path(location).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"

    ((*summary, duration),) = to_sorted_tuples(lake.run_summaries.read())
    assert summary == [day(RUN_DATE), "MAIN", 6, 1, 3, 5, 2, "partial", run.ingest_id]
    assert duration > 0


@pytest.mark.parametrize(
    ("run_date", "index"),
    [(RUN_DATE, "HOLLOW"), (RUN_DATE, "UNKNOWN"), ("2024-05-01", None)],
)
def test_run_without_index_members_is_marked_failed(lake, payloads, run_date, index):
    ingest(lake, payloads, [day(run_date)], index)
    assert to_sorted_tuples(lake.run_summaries.read(), "index_name", "status") == [
        (index, "failed")
    ]
    assert read_close_prices(lake) == []


def test_dry_run_counts_rows_without_writing(lake, payloads, tmp_path):
    run = ingest(lake, payloads, [day(RUN_DATE)], "SIDE", dry_run=True)
    assert to_sorted_tuples(run.summary(), "rows_read", "rows_written") == [(4, 0)]
    assert not list(tmp_path.iterdir())


def test_oversized_number_becomes_null_without_affecting_other_fields(spark):
    body = json.dumps({"data": [record("A", RUN_DATE, "2", VWAP=10**1200)]})
    validated_df = validate_payloads(
        make_payloads(spark, [], [make_price_payload(1, RUN_DATE, "A", body)]).prices
    )
    assert to_sorted_tuples(lake_rows(validated_df), "close_px", "vwap") == [
        (2.0, None)
    ]


def test_malformed_metadata_does_not_drop_quotes(spark, tmp_path):
    members = '"data": [{"priority": 0, "symbol": "A", "lastPrice": 3}]'
    malformed_metadata = ['{"last": "1", "last": "2"}', '[{"last": 1}]', '"-"']
    payloads = [
        make_index_payload(
            n, RUN_DATE, f"I{n}", f'{{"metadata": {metadata}, {members}}}'
        )
        for n, metadata in enumerate(malformed_metadata)
    ]
    quotes_df = queries.index_quotes(
        spark, write_inputs(tmp_path, index_payloads=payloads)
    )
    actual = to_sorted_tuples(quotes_df, "index_name", "last_price", "index_last")
    assert actual == [("I0", 3.0, 2.0), ("I1", 3.0, None), ("I2", 3.0, None)]


def test_rejected_rows_do_not_count_as_duplicates(spark, tmp_path):
    counts_df = queries.symbol_row_counts(
        spark, write_inputs(tmp_path, price_payloads=PRICE_PAYLOADS[:2])
    )
    actual = to_sorted_tuples(counts_df.drop("run_date"))
    assert actual == [("BAD", "rejected", 2, 2), ("GOOD", "accepted", 3, 2)]


def test_partition_location_matches_ledger(spark, lake, payloads, tmp_path):
    ingest(lake, payloads)
    input_dir = write_inputs(tmp_path, index_payloads=INDEX_PAYLOADS)
    locations_df = queries.partition_location(spark, input_dir, lake.prices.root)
    ledger_rows = to_sorted_tuples(lake.progress(), *locations_df.columns)
    assert len(ledger_rows) == 3 and set(ledger_rows) < set(
        to_sorted_tuples(locations_df)
    )


def test_later_valid_payload_resolves_quarantined_failure(spark, lake, payloads):
    ingest(lake, payloads)
    late_payloads = [
        make_price_payload(
            payload_id, RUN_DATE, symbol, [record(symbol, RUN_DATE, "1")]
        )
        for payload_id, symbol in ((8, "ABSENT"), (9, "BUSY"))
    ]
    for _ in range(2):
        ingest(
            lake,
            make_payloads(spark, INDEX_PAYLOADS, [*PRICE_PAYLOADS, *late_payloads]),
        )
        failures = to_sorted_tuples(
            lake.quarantine.read(), "requested_symbol", "resolved_by"
        )
        assert failures == [("ABSENT", 8), ("BAD", None), ("BUSY", 9)]


def test_rerun_leaves_price_files_unchanged(lake, payloads):
    ingest(lake, payloads)
    files = list_parquet_files(lake.prices.path)
    ingest(lake, payloads)
    assert list_parquet_files(lake.prices.path) == files


@pytest.mark.parametrize("table", ["prices", "ledger", "run_summaries"])
def test_interrupted_run_resumes_without_duplicates(lake, payloads, table):
    with pytest.raises(Stop), stop_at_table(table):
        ingest(lake, payloads)
    assert lake.progress().isEmpty() or read_close_prices(lake)
    ingest(lake, payloads)
    assert read_close_prices(lake) == [
        ("GOOD", 9.0),
        ("GOOD", 10.0),
        ("GOOD", 12.0),
        ("OTHER", 7.0),
    ]
    assert lake.progress().filter("is_done").count() == 3


def test_refetch_overwrites_its_own_batch_only_when_forced(spark, lake, payloads):
    ingest(lake, payloads)
    prices_before = read_close_prices(lake)
    other_date_files = list_parquet_files(f"{lake.prices.path}/run_date=2024-04-02")
    refetch = make_price_payload(8, RUN_DATE, "GOOD", [record("GOOD", RUN_DATE, "20")])
    payloads = make_payloads(spark, INDEX_PAYLOADS, [*PRICE_PAYLOADS, refetch])

    ingest(lake, payloads, [day(RUN_DATE)], "MAIN")
    assert read_close_prices(lake) == prices_before
    ingest(lake, payloads, [day(RUN_DATE)], "MAIN", force=True)
    assert read_close_prices(lake) == [("GOOD", 12.0), ("GOOD", 20.0), ("OTHER", 7.0)]
    assert (
        list_parquet_files(f"{lake.prices.path}/run_date=2024-04-02")
        == other_date_files
    )


@pytest.mark.parametrize("inputs", ["market", "awkward"])
def test_price_history_scan_preserves_raw_values(request, spark, inputs):
    folder = request.getfixturevalue(inputs)
    normalized_numbers = {
        key: coalesce(col(key).try_cast("double").cast("string"), key)
        for key in NUMBER_KEYS.values()
    }
    assert_results_equal(
        queries.price_history_scan(spark, folder).withColumns(normalized_numbers),
        spark.createDataFrame(run_sql_spec("requested_records", folder)).withColumns(
            normalized_numbers
        ),
    )
