"""Test analytics and data quality queries against hand-calculated edge cases on synthetic prices."""

import json
from datetime import date, timedelta
from math import log, nan, sqrt

import pytest

from closebook.analytics import queries as analytics
from closebook.quality import queries as quality
from closebook.warehouse import queries as warehouse
from tests.building import (
    at,
    day,
    make_extract_lines,
    make_index_payload,
    make_price,
    write_inputs,
)
from tests.comparing import to_sorted_tuples


def date_from_offset(days: int) -> date:
    """Return the date the given number of days after Monday, 2 January 2023."""
    return date(2023, 1, 2) + timedelta(days)


def series(symbol, closes, days=None, **columns):
    """Build a symbol's price rows from per-column lists, on consecutive days by default."""
    return [
        make_price(
            symbol,
            date_from_offset(days[i] if days else i),
            close,
            **{k: v[i] for k, v in columns.items()}
        )
        for i, close in enumerate(closes)
    ]


def near(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, raw_prices=(), **tables):
        return to_sorted_tuples(
            query(spark, write_inputs(tmp_path, raw_prices=raw_prices, **tables))
        )

    return run_query


def test_period_bars_start_weeks_on_monday_and_ignore_nulls_except_open(result):
    columns = {
        "open_px": [None, 2, 3],
        "high_px": [11, None, 16],
        "low_px": [9, 8, None],
        "volume": [1, 2, None],
        "turnover": [None, 20, None],
    }
    assert result(
        analytics.period_bars, series("A", [10, 12, 15], [0, 6, 7], **columns)
    ) == [
        ("A", "month", day("2023-01-01"), None, 16, 8, 15, 3, 20, 3, None),
        ("A", "week", date_from_offset(0), None, 11, 8, 12, 3, 20, 2, None),
        ("A", "week", date_from_offset(7), 3, 16, None, 15, None, None, 1, 25),
    ]


def test_52_week_flags_use_inclusive_365_day_lookback_and_ignore_ties(result):
    rows = result(
        analytics.rolling_52_week_flags, series("A", [9, 5, 5, 6], [0, 1, 365, 366])
    )
    assert [row[3:] for row in rows] == [
        (0, None, None, False, False),
        (1, 9, 9, False, True),
        (2, 9, 5, False, False),
        (2, 5, 5, True, False),
    ]


def test_moving_averages_require_full_windows_and_ignore_crossovers_within_tolerance(
    result,
):
    rows = result(
        analytics.moving_average_signals, series("A", [*[10] * 50, 10.00001, 110, 0.01])
    )
    assert [rows[i][2:] for i in (18, 19, 48, 49, 50, 51, 52)] == near(
        (None, None, None, None),
        (10, None, None, None),
        (10, None, None, None),
        (10, 10, False, None),
        (10.0000005, 10.0000002, False, None),
        (15.0000005, 12.0000002, True, "up"),
        (14.5005005, 11.8002002, True, None),
    )


def test_rolling_volatility_requires_20_returns(result):
    closes = [1, 2] * 10 + [1]
    prices = series("A", closes, high_px=[9, 3, *[None] * 18, 1], low_px=[2] * 21)
    expected = ("A", date_from_offset(20), log(2) * sqrt(20 / 19 * 252), (50 - 100) / 2)
    assert result(
        analytics.rolling_volatility, prices + series("B", closes[1:])
    ) == near(expected)


def test_trailing_returns_use_latest_close_as_of_lookback_date(result):
    prices = series("A", [10, 20, 25, 40, 50], [0, 29, 30, 364, 365])
    assert [row[2:] for row in result(analytics.trailing_returns, prices)] == [
        (None, None, None, None),
        (None, None, None, None),
        (date_from_offset(0), 150, None, None),
        (date_from_offset(30), 60, None, None),
        (date_from_offset(30), 100, date_from_offset(0), 400),
    ]


def test_max_drawdown_breaks_drawdown_and_peak_ties_by_earliest_date(result):
    prices = (
        series("A", [10, 10, 5, 10, 20, 10]) + series("B", [1, 2]) + series("C", [4, 3])
    )
    assert result(analytics.max_drawdown, prices) == [
        ("A", 50, date_from_offset(0), date_from_offset(2), date_from_offset(3)),
        ("B", 0, None, None, None),
        ("C", 25, date_from_offset(0), date_from_offset(1), None),
    ]


def test_volume_spike_requires_at_least_3x_median_of_full_20_day_window(result):
    baseline_volumes = [10, 20] * 10
    delivery_pcts = [40, 60, *[None] * 18, 7]
    prices = [
        *series(
            "JUST", [1] * 21, volume=[*baseline_volumes, 45], pct_delivery=delivery_pcts
        ),
        *series("UNDER", [1] * 21, volume=[*baseline_volumes, 44]),
        *series("SHORT", [1] * 21, volume=[0, *baseline_volumes[1:], 999]),
    ]
    assert result(analytics.volume_spikes, prices) == [
        ("JUST", date_from_offset(20), 45, 15, 3, 7, 50)
    ]


def test_split_detection_excludes_ratio_at_threshold(result):
    prices = series("A", [100, 100, 50, 10, 10], prev_close=[None, 70, 50, 10, 0])
    assert [row[3:] for row in result(analytics.split_adjusted_prices, prices)] == near(
        (False, 0.1, 10),
        (False, 0.1, 10),
        (True, 0.2, 10),
        (True, 1, 10),
        (False, 1, 10),
    )


def test_ema_starts_at_first_close_and_rsi_at_fifteenth(result):
    rows = result(
        analytics.recursive_indicators, series("A", [100, *[451] * 13, 334, 343])
    )
    assert [row[2:4] for row in rows[:2]] == near((100, 100), (154, 126))
    assert [row[4] for row in rows[13:]] == pytest.approx([None, 75, 100 * 4689 / 6210])


def test_top_movers_keeps_top_10_and_breaks_ties_by_ascending_symbol(result):
    prices = [row for symbol in "KJIHGFEDCBA" for row in series(symbol, [10, 15])]
    prices += series("Y", [10, 10], turnover=[nan, 7]) + series(
        "Z", [10, 5], turnover=[0, None]
    )
    assert [row[1:] for row in result(analytics.top_movers, prices)] == [
        *(("gainers", rank, symbol, 50) for rank, symbol in enumerate("ABCDEFGHIJ", 1)),
        ("losers", 1, "Z", -50),
        ("most_traded", 1, "Y", 7),
    ]


def test_market_breadth_interpolates_median_return_for_even_counts(result):
    closes = {"A": [10, 20, 10], "B": [10, 15], "C": [10, 10], "D": [10, 5]}
    prices = [
        row for item in closes.items() for row in series(*item, turnover=[None, 2, 3])
    ]
    assert result(analytics.market_breadth, prices) == [
        (date_from_offset(0), 4, 0, 0, 0, None, None, 0),
        (date_from_offset(1), 4, 2, 1, 1, 25, 8, 1),
        (date_from_offset(2), 1, 0, 1, 0, -50, 3, 0),
    ]


def test_market_beta_requires_60_returns(result):
    prices = series("A", [1, 2] * 30 + [1]) + series("FLAT", [5] * 61)
    prices += series("SHORT", [1, 3] * 30, range(100, 160))
    assert result(analytics.market_beta, prices) == near(
        ("A", 60, 2, 0, 1), ("FLAT", 60, 0, 0, None)
    )


def test_momentum_quintiles_order_by_prior_month_return_then_symbol(result):
    closes = {"A": [10, 20, 10], "B": [10, 20, 30], "C": [10, 5, 10]}
    prices = [row for item in closes.items() for row in series(*item, days=[0, 31, 59])]
    prices += series("GAP", [1, 2], [0, 59])
    assert [row[1:] for row in result(analytics.momentum_quintiles, prices)] == [
        (1, 1, -0.5, 1),
        (2, 1, 1, -0.5),
        (4, 1, 1, 0.5),
    ]


def test_rollup_counts_reclassified_stock_in_both_sectors_and_once_at_market_level(
    result,
):
    extracts = make_extract_lines(("2023-01-03", "A", "Tech"))
    prices = series("A", [1, 2], turnover=[5, 7])
    rows = result(analytics.sector_monthly_rollup, prices, stock_extracts=extracts)
    assert [row[1:] for row in rows] == near(
        ("industry", "Tech", "Unclassified", 1, 1, 7, log(2)),
        ("industry", "Unclassified", "Unclassified", 1, 1, 5, None),
        ("market", None, None, 1, 2, 12, log(2)),
        ("sector", "Tech", None, 1, 1, 7, log(2)),
        ("sector", "Unclassified", None, 1, 1, 5, None),
    )


def test_index_returns_use_constituents_as_of_previous_day(result):
    snapshots = [["A"], [" a", "B"], []]
    payloads = [
        make_index_payload(i, str(date_from_offset(i)), "I", members)
        for i, members in enumerate(snapshots)
    ]
    prices = series("A", [10, 20, 10, 10]) + series("B", [10, 10, 20, 30])
    rows = result(analytics.index_equal_weight_returns, prices, index_payloads=payloads)
    assert [row[2:] for row in rows] == [(1, 100, 200), (2, 25, 250), (2, 25, 312.5)]


def test_bar_consistency_allows_equal_values_and_missing_bounds(result):
    prices = [
        make_price(
            "EQUAL",
            date_from_offset(0),
            5,
            open_px=5,
            high_px=5,
            low_px=5,
            volume=0,
            delivery_volume=0,
        ),
        make_price(
            "NAN", date_from_offset(0), 9, open_px=1, high_px=nan, low_px=2, vwap=nan
        ),
        make_price(
            "SWAPPED",
            date_from_offset(0),
            5,
            high_px=4,
            low_px=6,
            volume=-1,
            delivery_volume=0,
        ),
    ]
    assert [
        (row[0], row[2]) for row in result(quality.check_bar_consistency, prices)
    ] == [
        ("NAN", "open_outside"),
        ("SWAPPED", "close_outside"),
        ("SWAPPED", "delivery_above_volume"),
        ("SWAPPED", "high_below_low"),
        ("SWAPPED", "negative_volume"),
    ]


def test_revision_history_ignores_unchanged_reloads_and_records_reverted_values(result):
    prices = [
        make_price("A", date_from_offset(0), close, run=date_from_offset(i))
        for i, close in enumerate([1, 1, 2, 1])
    ]
    loaded_at, _, revised_at, reverted_at = (row["ingested_at"] for row in prices)
    rows = result(quality.price_revision_history, prices)
    expected = [
        (1, 1, loaded_at, revised_at),
        (2, 2, revised_at, reverted_at),
        (3, 1, reverted_at, None),
    ]
    assert [row[2:] for row in rows] == expected


def test_late_rows_audit_includes_rows_at_watermark_and_excludes_corrections(result):
    prices = [
        make_price("A", date_from_offset(1), 1),
        make_price("A", date_from_offset(1), 2, run=date_from_offset(3)),
    ]
    prices += [
        make_price("B", date_from_offset(offset), 1, run=date_from_offset(3))
        for offset in (1, 2)
    ]
    assert result(quality.late_rows_audit, prices) == [
        ("B", date_from_offset(1), date_from_offset(3), date_from_offset(1), 2)
    ]


def test_gaps_count_trading_days_only(result):
    prices = series("A", [1] * 6, [0, 1, 4, 7, 8, 9]) + series("B", [1, 1], [1, 8])
    assert result(quality.missing_trading_days, prices) == [
        ("B", date_from_offset(4), date_from_offset(7), 2, False),
        ("B", date_from_offset(9), date_from_offset(9), 1, True),
    ]


def test_prev_close_reconciliation_accepts_difference_at_tolerance(result):
    prices = series("A", [0, 0, 4, 4, 4], prev_close=[9, 0.005, 0.0051, 2, nan])
    assert result(quality.reconcile_prev_close, prices) == [
        ("A", date_from_offset(2), date_from_offset(1), 0, 0.0051, None),
        ("A", date_from_offset(3), date_from_offset(2), 4, 2, 0.5),
    ]


def test_index_quote_reconciliation_counts_each_quote_once(result):
    quotes = [(" a", 0.005), ("A", 0.0051), ("A", 0.0051), ("B", 1), ("B", "-")]
    base_entry = {"priority": 0, "lastUpdateTime": "02-Jan-2023 15:30:00"}
    entries = [
        {**base_entry, "symbol": symbol, "lastPrice": last_price}
        for symbol, last_price in quotes
    ]
    payloads = [
        make_index_payload(
            1, str(date_from_offset(0)), "I", json.dumps({"data": entries})
        )
    ]
    rows = result(
        quality.reconcile_index_quotes, series("A", [0]), index_payloads=payloads
    )
    assert rows == [(date_from_offset(0), "I", 5, 1, 1, 1, 2)]


def test_ledger_reconciliation_requires_latest_status_to_match_done_exactly(result):
    status_updates = [
        ("A", "done"),
        ("B", "done"),
        ("b ", "DONE"),
        ("C", "done"),
        ("D", "failed"),
    ]
    ledger = [
        {
            "seq": seq,
            "run_date": date_from_offset(0),
            "symbol": symbol,
            "status": status,
        }
        for seq, (symbol, status) in enumerate(status_updates)
    ]
    prices = [make_price(symbol, date_from_offset(0), None) for symbol in "ABBE"]
    rows = result(quality.reconcile_ledger_loads, prices, ingest_ledger=ledger)
    assert [row[1:] for row in rows] == [
        ("B", "loaded_not_done", "DONE", 2),
        ("C", "done_not_loaded", "done", 0),
        ("E", "loaded_not_done", None, 1),
    ]


def test_company_name_history_closes_version_on_rename_or_removal(result):
    listings = [
        (0, "A", "Old"),
        (1, "A", "Old"),
        (2, "A", "old"),
        (3, None, "X"),
        (4, "A", None),
    ]
    extracts = [
        {
            "row_id": i,
            "snapshot_at": at(str(date_from_offset(i))),
            "symbol": symbol,
            "company_name": name,
        }
        for i, symbol, name in listings
    ]
    snapshot_times = [row["snapshot_at"] for row in extracts]
    assert result(warehouse.company_name_history, stock_extracts=extracts) == [
        ("A", None, "old", snapshot_times[4], None, None),
        ("A", "Old", None, snapshot_times[0], snapshot_times[2], "renamed"),
        ("A", "old", "Old", snapshot_times[2], snapshot_times[3], "removed"),
    ]
