"""Test how many times fact table builds shuffle the price data."""

import pytest

from closebook.functions.dates import weekdays_between
from closebook.plans.builds import build_daily_fact_by_month
from closebook.plans.prices import build_daily_fact
from closebook.sources.inputs import Inputs
from closebook.warehouse.fact import rebuild_fact
from closebook.warehouse.layout import Warehouse
from tests.building import day, list_parquet_files, make_price, make_raw_df
from tests.comparing import assert_results_equal
from tests.shuffles import shuffled_while_writing


def test_rebuild_shuffles_prices_once_and_writes_one_file_per_small_month(
    spark, tmp_path
):
    trade_dates = weekdays_between(day("2023-12-01"), day("2024-02-29"))
    raw_df = make_raw_df(
        spark,
        [make_price(symbol, d, float(d.day)) for symbol in "ABC" for d in trade_dates],
    )
    fact = Warehouse(spark, str(tmp_path)).fact
    with shuffled_while_writing("vwap") as shuffles:
        rebuild_fact(fact, raw_df)
    assert (len(shuffles), len(list_parquet_files(fact.path))) == (1, 3)
    assert_results_equal(fact.read(), build_daily_fact(raw_df))


@pytest.mark.parametrize("crowded_rows", [0, 22, 10_000])
def test_monthly_build_matches_full_build_with_split_and_skewed_months(
    spark, awkward, crowded_rows
):
    raw_df = Inputs(spark, awkward).raw_prices
    assert_results_equal(
        build_daily_fact_by_month(raw_df, 100, crowded_rows), build_daily_fact(raw_df)
    )
