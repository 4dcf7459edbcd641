"""Estimate the overlap between loads using HyperLogLog sketches per run date.

Sketches are mergeable, so any range of run dates can be estimated without rescanning the prices.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from closebook.operators.merge import overwrite_by_key
from closebook.plans.prices import PRICE_KEY, stage_price_versions
from closebook.schemas import BINARY, DATE, LONG, schema
from closebook.session import checkpoint_rows
from closebook.sources.tables import Table

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
_PRECISION = 14
_SKETCH_KEYS = {"symbols": ("symbol",), "price_keys": PRICE_KEY}


def get_sketch_table(spark: SparkSession, root: str) -> Table:
    """Return the table that stores the symbol and price key sketches for each run date."""
    table_schema = schema(
        run_date=DATE, staged_rows=LONG, symbols=BINARY, price_keys=BINARY
    )
    return Table(spark, root, "load_sketches", table_schema)


def store_sketches(table: Table, raw_prices: DataFrame) -> None:
    """Compute sketches for each run date in ``raw_prices`` and upsert them by run date."""
    sketch_aggs = (
        hll_sketch_agg(xxhash64(*key), _PRECISION).alias(name)
        for name, key in _SKETCH_KEYS.items()
    )
    by_run_date = stage_price_versions(raw_prices).groupBy("run_date")
    sketches = by_run_date.agg(count("*").alias("staged_rows"), *sketch_aggs)
    overwrite_by_key(table, checkpoint_rows(sketches), ["run_date"])


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols and price keys, both per run date and cumulatively."""
    running_window = Window.orderBy("run_date")
    return sketches.select(
        "run_date",
        "staged_rows",
        *(hll_sketch_estimate(name).alias(name) for name in _SKETCH_KEYS),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in _SKETCH_KEYS
        ),
    )


def estimate_distinct_in_range(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct symbols and price keys over an inclusive range of run dates."""
    return sketches.filter(col("run_date").between(start_date, end_date)).agg(
        F.sum("staged_rows").alias("staged_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_KEYS
        ),
    )
