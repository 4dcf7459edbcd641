"""Audits of the loaded prices: inconsistencies, revisions, late arrivals and gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnan,
    isnotnull,
    lag,
    lead,
    row_number,
    when,
)

from closebook.functions.dates import time_slot
from closebook.operators.dedup import latest_per_key
from closebook.operators.joins import broadcast_daily_table
from closebook.plans.prices import PRICE_KEY, VERSION, symbol_window

_REVISION_BUCKET = timedelta(minutes=1)


def find_inconsistent_bars(prices: DataFrame) -> DataFrame:
    """Return one row per price and violated rule. Null and NaN values are not violations."""

    def is_below(left: str, right: str) -> Column:
        return (col(left) < col(right)) & ~isnan(right)

    def is_out_of_range(column: str) -> Column:
        return is_below(column, "low_price") | is_below("high_price", column)

    rules = {
        "high_below_low": is_below("high_price", "low_price"),
        "open_outside": is_out_of_range("open_price"),
        "close_outside": is_out_of_range("close_price"),
        "vwap_outside": is_out_of_range("vwap"),
        "negative_volume": col("volume") < 0,
        "delivery_above_volume": col("delivery_volume") > col("volume"),
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return prices.select(
        *PRICE_KEY, explode(violations).alias("rule_name"), "run_id"
    ).filter(isnotnull("rule_name"))


def build_close_revisions(versions: DataFrame) -> DataFrame:
    """Build the revision history of each close, with the interval in which each value was current.

    Reloads of an unchanged close are first dropped within one-minute buckets to limit skew. A
    frequently fetched price then enters its window with only its changes and one row per minute.
    """

    def drop_unchanged_closes(df: DataFrame, *bucket_cols: Column) -> DataFrame:
        last_loaded_close = lag("close_price").over(
            Window.partitionBy(*PRICE_KEY, *bucket_cols).orderBy("ingested_at")
        )
        return df.withColumn(
            "same", last_loaded_close.eqNullSafe(col("close_price"))
        ).filter("NOT same")

    loads = latest_per_key(versions, [*PRICE_KEY, "ingested_at"], VERSION)
    revisions = drop_unchanged_closes(
        drop_unchanged_closes(loads, time_slot("ingested_at", _REVISION_BUCKET))
    )
    window = Window.partitionBy(*PRICE_KEY).orderBy("ingested_at")
    return revisions.select(
        *PRICE_KEY,
        row_number().over(window).alias("revision"),
        "close_price",
        col("ingested_at").alias("known_from"),
        lead("ingested_at").over(window).alias("known_to"),
    )


def find_late_prices(versions: DataFrame) -> DataFrame:
    """Find late-arriving prices: those dated on or before the high-water mark when first loaded."""
    prior_runs = Window.orderBy("first_run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        versions.groupBy(col("run_date").alias("first_run_date"))
        .agg(F.max("price_date").alias("newest"))
        .select("first_run_date", F.max("newest").over(prior_runs).alias("mark_date"))
    )
    return (
        versions.groupBy(*PRICE_KEY)
        .agg(F.min("run_date").alias("first_run_date"))
        .join(broadcast_daily_table(high_water_marks), "first_run_date")
        .filter(col("price_date") <= col("mark_date"))
        .select(
            *PRICE_KEY,
            "first_run_date",
            "mark_date",
            datediff("first_run_date", "price_date").alias("days_late"),
        )
    )


def find_trading_gaps(staged: DataFrame) -> DataFrame:
    """Find each range of consecutive trading days on which a listed stock has no row.

    The calendar is the set of dates on which any stock has a row. Gaps are computed from the
    distance between a stock's consecutive rows, so the missing days are never materialized.
    """
    valid_rows = staged.filter(col("symbol") != "")
    date_window = Window.orderBy("price_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        valid_rows.select("price_date")
        .distinct()
        .withColumns(
            {
                "day_number": row_number().over(date_window),
                "day_before": lag("price_date").over(date_window),
                "day_after": lead("price_date").over(date_window),
                "day_count": count("*").over(full_window).cast("int"),
                "last_day": F.max("price_date").over(full_window),
            }
        )
    )
    next_day_number = lead("day_number").over(symbol_window())
    return (
        valid_rows.select(*PRICE_KEY)
        .distinct()
        .repartition("symbol")
        .join(broadcast_daily_table(calendar), "price_date")
        .select(
            "symbol",
            col("day_after").alias("gap_start"),
            coalesce(lead("day_before").over(symbol_window()), "last_day").alias(
                "gap_end"
            ),
            (coalesce(next_day_number - 1, "day_count") - col("day_number")).alias(
                "missing_days"
            ),
            next_day_number.isNull().alias("is_open"),
        )
        .filter(col("missing_days") > 0)
    )
