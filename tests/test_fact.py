"""Test the fact table against hand-calculated values and cover its three update strategies."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from closebook import schemas
from closebook.functions.dates import days_between
from closebook.plans.increments import fact_drift, run_index_expr
from closebook.plans.prices import build_daily_fact, staged_prices
from closebook.plans.stocks import get_staged_symbols
from closebook.sources.tables import SchemaChangeError
from closebook.warehouse.fact import (
    extend_fact,
    extend_fact_run_by_run,
    rebuild_fact,
    reprocess_fact,
    restate_fact,
)
from closebook.warehouse.layout import Warehouse, month_partitioned_table
from tests import awkward_inputs
from tests.building import (
    at,
    day,
    list_parquet_files,
    make_price,
    make_raw_df,
    unreadable,
)
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.shuffles import shuffled_while_writing

RAW_PRICES = [
    make_price(" aaa ", "2023-12-29", 100.0, high_px=101.0, low_px=99.0),
    make_price("AAA", "2024-01-01", 110.0, series=" EQ ", high_px=112.0, low_px=100.0),
    make_price("AAA", "2024-01-02", 500.0, series="BE"),
    make_price("AAA", "2024-01-03", 99.0, low_px=98.0),
    make_price("AAA", "2024-01-04", None),
    make_price("AAA", "2024-01-05", 7.0, series="eq"),
    make_price("AAA", "2024-01-08", 100.0, high_px=98.0, low_px=101.0),
    make_price("BBB", "2023-10-02", 0.0),
    make_price("BBB", "2024-01-02", 5.0),
    make_price(None, "2024-01-02", 1.0),
    make_price("  ", "2024-01-02", 1.0),
    make_price("CCC", "2024-01-02", 2.0, series="SM"),
]
CORRECTED_PRICE = make_price("AAA", "2023-12-29", 88.0, run="2024-01-09")
LATE = make_price("BBB", "2024-01-08", 10.0, run="2024-01-09")
NEW_PRICE = make_price("BBB", "2024-01-09", 11.0)


@pytest.fixture
def fact(spark, tmp_path):
    fact = Warehouse(spark, str(tmp_path)).fact
    rebuild_fact(fact, make_raw_df(spark, RAW_PRICES))
    return fact


def returns(df):
    return to_sorted_tuples(
        df, "symbol", col("price_date").cast("string"), "daily_return_pct"
    )


def test_staging_and_fact_models_match_hand_calculated_values(spark):
    raw_df = make_raw_df(spark, RAW_PRICES)
    assert staged_prices(raw_df).count() == 10
    assert to_sorted_tuples(get_staged_symbols(raw_df)) == [
        ("",),
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]
    columns = (
        "symbol",
        "price_date",
        "prev_close_price",
        "daily_return_pct",
        "intraday_range",
    )
    assert to_sorted_tuples(build_daily_fact(raw_df), *columns) == [
        ("", day("2024-01-02"), None, None, None),
        ("AAA", day("2023-12-29"), None, None, 2.0),
        ("AAA", day("2024-01-01"), 100.0, 10.0, 12.0),
        ("AAA", day("2024-01-03"), 110.0, -10.0, None),
        ("AAA", day("2024-01-08"), 99.0, 1.0101, -3.0),
        ("BBB", day("2023-10-02"), None, None, None),
        ("BBB", day("2024-01-02"), 0.0, None, None),
    ]


def test_extend_appends_only_new_dates_but_uses_late_rows_for_previous_close(
    spark, fact
):
    original_returns = returns(fact.read())
    original_files = list_parquet_files(fact.path)
    for _ in range(2):
        extend_fact(
            fact, make_raw_df(spark, [*RAW_PRICES, CORRECTED_PRICE, LATE, NEW_PRICE])
        )
        assert returns(fact.read()) == [*original_returns, ("BBB", "2024-01-09", 10.0)]
    assert original_files < list_parquet_files(fact.path)


def test_empty_fact_has_no_high_water_mark(spark, fact):
    rebuild_fact(fact, make_raw_df(spark, []))
    extend_fact(fact, make_raw_df(spark, RAW_PRICES))
    assert fact.read().count() == 7


@pytest.mark.parametrize("update", [extend_fact, restate_fact])
def test_schema_mismatch_raises_and_leaves_fact_unchanged(spark, fact, update):
    old_schema_df = fact.read().drop("vwap")
    month_partitioned_table(
        spark, fact.root, fact.name, old_schema_df.schema
    ).overwrite(old_schema_df)
    original_files = list_parquet_files(fact.path)
    with pytest.raises(SchemaChangeError, match="vwap was added"):
        update(fact, make_raw_df(spark, [*RAW_PRICES, NEW_PRICE]))
    assert list_parquet_files(fact.path) == original_files


def test_restate_updates_next_row_across_months_and_skips_unaffected_partitions(
    spark, fact
):
    october_files = list_parquet_files(f"{fact.path}/price_year=2023/price_month=10")
    changes_df = restate_fact(fact, make_raw_df(spark, [CORRECTED_PRICE, LATE]))
    assert to_sorted_tuples(changes_df) == [
        ("AAA", day("2023-12-29"), "updated"),
        ("AAA", day("2024-01-01"), "updated"),
        ("BBB", day("2024-01-08"), "inserted"),
    ]
    assert {("AAA", "2024-01-01", 25.0), ("BBB", "2024-01-08", 100.0)} < set(
        returns(fact.read())
    )
    assert (
        list_parquet_files(f"{fact.path}/price_year=2023/price_month=10")
        == october_files
    )


def test_correction_between_rows_in_same_month_reads_only_that_partition(spark, fact):
    with unreadable(f"{fact.path}/price_year=2023"):
        restate_fact(
            fact,
            make_raw_df(
                spark, [make_price("AAA", "2024-01-03", 50.0, run="2024-01-09")]
            ),
        )
    expected_returns = {("AAA", "2024-01-03", -54.5455), ("AAA", "2024-01-08", 100.0)}
    assert expected_returns < set(returns(fact.read()))


def test_restate_finds_adjacent_rows_across_years_without_reading_partitions_between(
    spark, fact
):
    monthly_dates = [f"2023-{month:02}-02" for month in range(1, 13)]
    raw_rows = [
        *(make_price("BUSY", day, 1.0) for day in monthly_dates),
        make_price("RARE", "2022-01-03", 4.0),
    ]
    rebuild_fact(fact, make_raw_df(spark, raw_rows))
    late_rows = [
        make_price("NEW", "2024-01-02", 1.0),
        make_price("RARE", "2024-01-03", 6.0),
    ]
    restate_fact(fact, make_raw_df(spark, late_rows[:1]))
    with unreadable(f"{fact.path}/price_year=2023"):
        restate_fact(fact, make_raw_df(spark, late_rows[1:]))
    assert returns(fact.read())[-1] == ("RARE", "2024-01-03", 50.0)
    with unreadable(f"{fact.path}/price_year=2023"):
        restate_fact(fact, make_raw_df(spark, [make_price("RARE", "2022-06-01", 5.0)]))
    assert returns(fact.read())[-2:] == [
        ("RARE", "2022-06-01", 25.0),
        ("RARE", "2024-01-03", 20.0),
    ]


def test_reprocess_reports_drift_once(spark, fact):
    raw_df = make_raw_df(spark, [*RAW_PRICES[:-2], CORRECTED_PRICE, LATE])
    warehouse = Warehouse(spark, fact.root, raw_df)
    drift_df = reprocess_fact(warehouse, at("2024-02-01"))
    changed_columns = (
        "close_price,high_price,ingested_at,intraday_range,low_price,run_id"
    )
    assert to_sorted_tuples(drift_df.drop("price_date")) == [
        ("", "surplus", None, 1.0, None, None, None),
        ("AAA", "changed", changed_columns, 100.0, 88.0, None, None),
        (
            "AAA",
            "changed",
            "daily_return_pct,prev_close_price",
            110.0,
            110.0,
            10.0,
            25.0,
        ),
        ("BBB", "missing", None, None, 10.0, None, 100.0),
    ]
    assert reprocess_fact(warehouse, at("2024-02-02")).isEmpty()
    assert_results_equal(fact.read(), build_daily_fact(raw_df))


def test_files_are_partitioned_by_month_and_sorted_by_symbol_and_date(fact):
    for path in Path(fact.path).rglob("*.parquet"):
        keys = pq.ParquetFile(path).read(["symbol", "price_date"]).to_pylist()
        assert keys == sorted(keys, key=lambda key: list(key.values()))
        for key in keys:
            partition_dir = f"price_year={key['price_date'].year}/price_month={key['price_date'].month}"
            assert path.parent == Path(fact.path, partition_dir)


def test_backfilling_new_symbol_does_not_rewrite_files(spark, fact):
    original_files = list_parquet_files(fact.path)
    close_by_date = {"2023-10-02": 4.0, "2024-01-02": 5.0}
    restate_fact(
        fact,
        make_raw_df(
            spark, [make_price("NEW", *item) for item in close_by_date.items()]
        ),
    )
    assert returns(fact.read())[-2:] == [
        ("NEW", "2023-10-02", None),
        ("NEW", "2024-01-02", 25.0),
    ]
    assert original_files < list_parquet_files(fact.path)


def test_replayed_and_stale_records_do_not_rewrite_files(spark, fact):
    original_files = list_parquet_files(fact.path)
    stale_price = make_price("AAA", "2024-01-08", 1.0, run="2024-01-07")
    assert restate_fact(
        fact, make_raw_df(spark, [*RAW_PRICES[:3], stale_price])
    ).isEmpty()
    assert list_parquet_files(fact.path) == original_files


def test_out_of_order_restatements_match_full_build(spark, tmp_path):
    rows = awkward_inputs.tables()["raw_prices"]
    random.Random(4).shuffle(rows)
    fact = Warehouse(spark, str(tmp_path)).fact
    for batch in (rows[:900], rows[900:-20], rows[-20:], rows[500:1500]):
        restate_fact(fact, make_raw_df(spark, batch))
    assert_results_equal(fact.read(), build_daily_fact(make_raw_df(spark, rows)))


@pytest.mark.parametrize(
    "history", [[], RAW_PRICES], ids=["from nothing", "from a stored fact"]
)
def test_single_pass_backfill_matches_sequential_runs(spark, tmp_path, history):
    rng = random.Random(5)
    run_dates = days_between(day("2024-01-09"), day("2024-01-14"))
    incoming_rows = [
        make_price(symbol, trade_date, rng.uniform(1, 9), run_date)
        for run_date in (run_dates[1], run_dates[2], run_dates[4], run_dates[5])
        for symbol in ("AAA", "BBB", "NEW", "RARE")
        for trade_date in rng.sample(days_between(day("2024-01-07"), run_date), 3)
    ]
    sequential_fact, single_pass_fact = (
        month_partitioned_table(spark, str(tmp_path), name, schemas.VERSIONED_FACT)
        for name in "ab"
    )
    for table in (sequential_fact, single_pass_fact):
        rebuild_fact(table, make_raw_df(spark, history))
    raw_df = make_raw_df(spark, history + incoming_rows)
    for run_date in run_dates:
        extend_fact(sequential_fact, raw_df.filter(col("run_date") <= run_date))
    extend_fact_run_by_run(
        single_pass_fact,
        raw_df,
        run_index_expr(run_dates, col("run_date")),
        len(run_dates),
    )
    assert_results_equal(single_pass_fact.read(), sequential_fact.read())


def test_initial_extend_shuffles_prices_once(spark, tmp_path):
    fact = Warehouse(spark, str(tmp_path)).fact
    with shuffled_while_writing("vwap") as shuffles:
        extend_fact(fact, make_raw_df(spark, RAW_PRICES))
    assert len(shuffles) == 1
    assert_results_equal(fact.read(), build_daily_fact(make_raw_df(spark, RAW_PRICES)))


@pytest.mark.parametrize("key", ["made-up damage", None])
def test_corrupted_price_key_is_reported_as_drift(fact, key):
    corrupted_df = fact.read().withColumn("price_key", lit(key).cast("string"))
    assert (
        to_sorted_tuples(fact_drift(corrupted_df, fact.read()), "changed_columns")
        == [("price_key",)] * 7
    )
