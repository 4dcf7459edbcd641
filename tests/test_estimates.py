"""Test sketch-based estimates against exact values."""

import numpy as np
import pytest

from closebook.analytics.market import RETURN_QUANTILES
from closebook.analytics.queries import approx_return_quantiles
from closebook.quality import overlap
from closebook.quality.queries import approx_distinct_keys
from tests.building import day, make_price, make_raw_df
from tests.comparing import run_sql_spec, to_sorted_tuples

INPUT_DATASETS = ["large_market", "awkward", "empty"]


@pytest.mark.parametrize("inputs", INPUT_DATASETS)
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    request, spark, inputs
):
    input_dir = request.getfixturevalue(inputs)
    returns_pdf = (
        run_sql_spec("sound_prices", input_dir).to_pandas().dropna(subset="return_pct")
    )
    groups = dict(
        list(returns_pdf.groupby(returns_pdf.price_date.astype(str).str[:7]).return_pct)
    )
    if groups:
        groups["all"] = returns_pdf.return_pct
    rows = approx_return_quantiles(spark, input_dir).collect()
    assert sorted(row.time_span for row in rows) == sorted(groups)
    for row in rows:
        values = np.sort(groups[row.time_span])
        assert row.observations == len(values)
        for name, quantile in RETURN_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= len(values) / 1000 + 1
            )


@pytest.mark.parametrize("inputs", INPUT_DATASETS)
def test_distinct_counts_are_within_five_percent(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    exact_counts = (
        run_sql_spec("exact_distinct_keys", input_dir).sort_by("run_date").to_pylist()
    )
    estimates = (
        approx_distinct_keys(spark, input_dir).toArrow().sort_by("run_date").to_pylist()
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        for name in ("run_date", "staged_rows"):
            assert estimate.pop(name) == expected.pop(name)
        assert estimate == pytest.approx(expected, rel=0.05, abs=2)


def test_stored_sketches_estimate_distinct_counts_over_date_range(spark, tmp_path):
    table = overlap.get_sketch_table(spark, str(tmp_path))
    loads = [
        ("2024-01-02", "XY"),
        ("2024-01-03", "Q"),
        ("2024-01-03", "AB"),
        ("2024-01-04", "BC"),
    ]
    for run_date, symbols in loads:
        overlap.store_sketches(
            table, make_raw_df(spark, [make_price(s, run_date, 1.0) for s in symbols])
        )
    estimate_df = overlap.estimate_distinct_in_range(
        table.read(), day("2024-01-03"), day("2024-01-04")
    )
    assert to_sorted_tuples(estimate_df) == [(4, 3, 4)]
