"""End-to-end job tests: idempotency, recovery at every stage, and consistency between jobs."""

from dataclasses import replace

import pytest

from closebook.functions.dates import scheduled_time, weekdays_between
from closebook.ingest.job import ingest
from closebook.ingest.lake import Lake
from closebook.warehouse.fact import rebuild_fact
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.refresh import IngestFailedError, Refresher
from tests.building import (
    day,
    make_index_payload,
    make_payloads,
    make_price,
    make_price_payload,
    make_raw_df,
    record,
    unreadable,
)
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.shuffles import shuffled_while_writing
from tests.small_feed import (
    HISTORICAL_PRICES,
    FRIDAY,
    INDEX_PAYLOADS,
    MONDAY,
    PRICE_PAYLOADS,
    SATURDAY,
    THURSDAY,
)
from tests.stopping import Stop, stop_at_table, stop_while_publishing


@pytest.fixture
def new_refresher(spark, tmp_path_factory):
    def create(
        historical_prices=HISTORICAL_PRICES,
        indexes=INDEX_PAYLOADS,
        prices=PRICE_PAYLOADS,
    ):
        root = tmp_path_factory.mktemp("refresh")
        make_raw_df(spark, historical_prices).write.parquet(str(root / "earlier"))
        warehouse = Warehouse(spark, str(root / "warehouse"), str(root / "earlier"))
        rebuild_fact(warehouse.fact, warehouse.raw_prices())
        return Refresher(
            make_payloads(spark, indexes, prices),
            Lake(spark, str(root / "lake")),
            warehouse,
        )

    return create


def read_close_prices(refresher):
    columns = ("symbol", "price_date", "prev_close_price", "close_price")
    return [
        row[2:] for row in to_sorted_tuples(refresher.warehouse.fact.read(), *columns)
    ]


@pytest.mark.parametrize("stop_at", [stop_at_table, stop_while_publishing])
def test_refresh_interrupted_at_each_stage_writes_no_duplicates(new_refresher, stop_at):
    refresher = new_refresher()
    stages = [
        "prices",
        "ledger",
        "loaded_files",
        "daily_prices",
        "stocks",
        "stock_history_open",
        "check_results",
        "check_tallies",
    ]
    for table in stages:
        with pytest.raises(Stop), stop_at(table):
            refresher.refresh(day(FRIDAY))
    for _ in range(2):
        assert refresher.refresh(day(FRIDAY)).gate.passed
        assert read_close_prices(refresher) == [(None, 10.0), (8.0, 12.0)]
        assert refresher.lake.prices.read().count() == 2
        assert refresher.warehouse.raw_prices().count() == 3
        assert to_sorted_tuples(
            refresher.warehouse.history.read(), "symbol", "valid_to"
        ) == [("AAA", None)]


def test_failed_check_does_not_roll_back_and_passes_with_quarantine(new_refresher):
    refresher = new_refresher([*HISTORICAL_PRICES, make_price(None, THURSDAY, 1.0)])
    assert not refresher.refresh(day(FRIDAY)).gate.passed
    assert read_close_prices(refresher) == [(None, 10.0), (8.0, 12.0)]
    assert not refresher.warehouse.history.exists()

    assert (
        replace(refresher, quarantine=True)
        .backfill(day(FRIDAY), day(MONDAY))
        .gate.passed
    )
    assert read_close_prices(refresher) == [
        (None, 10.0),
        (8.0, 12.0),
        (12.0, 24.0),
        (1.0, 2.0),
    ]
    assert to_sorted_tuples(refresher.warehouse.quarantine.read(), "column_name") == [
        ("symbol",)
    ]
    assert to_sorted_tuples(refresher.warehouse.history.read(), "symbol") == [
        ("AAA",),
        ("NEW",),
    ]


def test_backfill_matches_daily_jobs_and_rerun_applies_corrections(new_refresher):
    daily_job = new_refresher()
    backfill_job = new_refresher()
    for run_date in weekdays_between(day(FRIDAY), day(MONDAY)):
        daily_job.refresh(run_date, scheduled_time(run_date))
    with pytest.raises(Stop), stop_at_table("daily_prices"):
        backfill_job.backfill(day(THURSDAY), day(MONDAY))
    for _ in range(2):
        backfill_job.backfill(day(THURSDAY), day(MONDAY))
        assert_results_equal(
            backfill_job.warehouse.fact.read(), daily_job.warehouse.fact.read()
        )
    assert read_close_prices(backfill_job) == [
        (None, 10.0),
        (8.0, 12.0),
        (12.0, 24.0),
        (1.0, 2.0),
    ]

    for _ in range(2):
        backfill_job.rerun(day(FRIDAY), day(MONDAY))
        assert read_close_prices(backfill_job) == [
            (None, 8.0),
            (8.0, 16.0),
            (16.0, 24.0),
            (None, 1.0),
            (1.0, 2.0),
        ]
        assert backfill_job.warehouse.raw.read().count() == 6


def test_weekend_backfill_adds_no_rows(new_refresher):
    refresher = new_refresher()
    refresher.backfill(day(SATURDAY), day(SATURDAY))
    assert read_close_prices(refresher) == [(None, 10.0)]


@pytest.mark.parametrize("last_close", ["2", "0"], ids=["all sound", "last day bad"])
def test_backfill_checks_and_snapshots_match_daily_jobs(new_refresher, last_close):
    prices = [
        *PRICE_PAYLOADS[:3],
        make_price_payload(4, MONDAY, "NEW", [record("NEW", MONDAY, last_close)]),
    ]
    daily_job = new_refresher(prices=prices)
    backfill_job = new_refresher(prices=prices)
    for run_date in (day(FRIDAY), day(MONDAY)):
        daily_job.refresh(run_date, scheduled_time(run_date))
    for _ in range(2):
        backfill_job.backfill(day(FRIDAY), day(MONDAY), scheduled_time)
        assert_results_equal(
            backfill_job.warehouse.history.read(), daily_job.warehouse.history.read()
        )
        assert_results_equal(
            backfill_job.warehouse.check_results.read(),
            daily_job.warehouse.check_results.read(),
        )
    assert backfill_job.warehouse.check_results.read().count() == 40
    expected = [
        ("AAA", scheduled_time(day(FRIDAY))),
        ("NEW", scheduled_time(day(MONDAY))),
    ]
    versions = to_sorted_tuples(
        backfill_job.warehouse.history.read(), "symbol", "valid_from"
    )
    assert versions == (expected if last_close == "2" else expected[:1])


def test_incremental_refresh_retains_prior_closes_and_failures_without_reading_old_files(
    new_refresher,
):
    suspended_price = make_price("OLD", "2022-01-03", 5.0, run_id=None)
    indexes = [*INDEX_PAYLOADS, make_index_payload(9, MONDAY, "SIDE", ["OLD"])]
    prices = [
        *PRICE_PAYLOADS,
        make_price_payload(9, MONDAY, "OLD", [record("OLD", MONDAY, "6")]),
    ]
    refresher = new_refresher([*HISTORICAL_PRICES, suspended_price], indexes, prices)
    refresher.refresh(day(FRIDAY))

    warehouse = refresher.warehouse
    old_paths = (
        warehouse.earlier_path,
        warehouse.raw.path,
        f"{warehouse.fact.path}/price_year=2022",
    )
    with unreadable(*old_paths):
        report = refresher.refresh(day(MONDAY))
    assert read_close_prices(refresher)[2:] == [
        (12.0, 24.0),
        (1.0, 2.0),
        (None, 5.0),
        (5.0, 6.0),
    ]
    assert to_sorted_tuples(warehouse.dimension.read(), "symbol") == [
        ("AAA",),
        ("NEW",),
        ("OLD",),
    ]
    failed_checks = to_sorted_tuples(
        report.gate.results.filter("failures > 0"), "layer", "column_name", "failures"
    )
    assert failed_checks == [
        (layer, "run_id", 1) for layer in ("fact", "raw", "staged")
    ]
    assert to_sorted_tuples(report.left_out()) == [("NEW", day(FRIDAY), day(MONDAY))]


def test_refresh_catches_up_fact_table_that_lags_summary(spark, new_refresher):
    refresher = new_refresher()
    refresher.refresh(day(FRIDAY))
    rebuild_fact(refresher.warehouse.fact, make_raw_df(spark, []))
    refresher.refresh(day(MONDAY))
    assert read_close_prices(refresher) == [
        (None, 8.0),
        (8.0, 12.0),
        (12.0, 24.0),
        (None, 1.0),
        (1.0, 2.0),
    ]


def test_two_indexes_refreshed_on_same_date_both_load_into_fact_table(new_refresher):
    indexes = [
        make_index_payload(1, MONDAY, "X", ["AAA"]),
        make_index_payload(2, MONDAY, "Y", ["NEW"]),
    ]
    refresher = new_refresher(indexes=indexes)
    for name in "XY":
        assert (
            replace(refresher, index_name=name)
            .refresh(day(MONDAY))
            .left_out()
            .isEmpty()
        )
    assert read_close_prices(refresher) == [
        (None, 10.0),
        (10.0, 24.0),
        (None, 1.0),
        (1.0, 2.0),
    ]


def test_failed_ingest_skips_downstream_stages(new_refresher):
    refresher = new_refresher()
    ingest(refresher.lake, refresher.payloads, [day(FRIDAY)])
    with pytest.raises(IngestFailedError, match=f"{FRIDAY}.*HOLLOW") as exc_info:
        replace(refresher, index_name="HOLLOW").refresh(day(FRIDAY))
    assert list(exc_info.value.stages.values()) == ["failed", *["skipped"] * 4]
    warehouse = refresher.warehouse
    tables = (
        warehouse.raw,
        warehouse.dimension,
        warehouse.check_results,
        warehouse.history,
    )
    assert not any(table.exists() for table in tables)


def test_rerun_does_not_shuffle_unchanged_prices(new_refresher):
    historical_prices = [make_price(f"S{i:03}", THURSDAY, 1.0) for i in range(200)]
    indexes = [make_index_payload(1, FRIDAY, "TOP", ["S000"])]
    prices = [make_price_payload(1, FRIDAY, "S000", [record("S000", THURSDAY, 2.0)])]
    refresher = new_refresher(historical_prices, indexes, prices)
    with shuffled_while_writing("intraday_range") as shuffle_counts:
        refresher.rerun(day(FRIDAY), day(FRIDAY))
    assert read_close_prices(refresher) == [(None, 2.0), *[(None, 1.0)] * 199]
    assert sum(shuffle_counts) == 1
