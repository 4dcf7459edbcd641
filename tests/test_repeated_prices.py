"""Tests for detecting duplicate staged prices."""

from closebook.quality.suite import find_duplicate_prices
from tests.building import make_price, make_raw_df
from tests.comparing import to_sorted_tuples
from tests.shuffles import collect_executed_plan_nodes

DAY, NEXT_DAY = "2024-01-02", "2024-01-03"


def test_counts_distinct_loads_and_closes_without_expand_node(spark):
    raw_rows = [
        *[make_price("AGREED", DAY, float("nan"))] * 2,
        *[make_price("DISPUTED", DAY, 1.0)] * 2,
        make_price(" disputed", DAY, 2.0, run=NEXT_DAY),
        make_price("SINGLE", DAY, 1.0),
    ]
    duplicates_df = find_duplicate_prices(make_raw_df(spark, raw_rows))
    assert to_sorted_tuples(duplicates_df.drop("price_date")) == [
        ("AGREED", 2, 1, 1),
        ("DISPUTED", 3, 2, 2),
    ]
    assert "Expand" not in {
        node.nodeName() for node in collect_executed_plan_nodes(duplicates_df)
    }
