"""Reconciliation checks between sources that should agree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from closebook.functions.keys import normalize_symbol
from closebook.functions.measures import is_finite
from closebook.ingest.indexes import RUN_KEY
from closebook.ingest.ledger import LEDGER_KEY, get_ledger_state
from closebook.operators.joins import skew_join
from closebook.plans.prices import PRICE_KEY, symbol_window, with_previous_close

# Prices are quoted to two decimal places, so values within half of 0.01 are treated as equal.
PRICE_TOLERANCE = 0.005


def find_previous_close_mismatches(prices: DataFrame) -> DataFrame:
    """Return prices where the feed's previous close differs from the derived one.

    A mismatch indicates a gap, a data error or a stock split.
    """
    feed = col("feed_prev_close")
    derived = col("prev_close_price")
    return (
        with_previous_close(prices)
        .withColumn("prev_date", lag("price_date").over(symbol_window()))
        .filter(
            is_finite(feed)
            & is_finite(derived)
            & (F.abs(feed - derived) > PRICE_TOLERANCE)
        )
        .select(
            *PRICE_KEY,
            "prev_date",
            derived,
            feed,
            try_divide(feed, derived).alias("ratio"),
        )
    )


def compute_quote_agreement(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare quotes with the same day's close and count each outcome per run date and index."""
    normalized_quotes = quotes.withColumns(
        {"symbol": normalize_symbol("symbol"), "price_date": col("quote_date")}
    )
    joined = skew_join(
        normalized_quotes, prices.select(*PRICE_KEY, "close_price"), PRICE_KEY, "left"
    )
    match_status = (
        when(isnull("last_price") | isnull("price_date"), "unusable")
        .when(isnull("close_price"), "unpriced")
        .when(
            F.abs(col("last_price") - col("close_price")) <= PRICE_TOLERANCE, "agreeing"
        )
        .otherwise("differing")
    )
    statuses = ("unusable", "unpriced", "agreeing", "differing")
    return joined.groupBy(*RUN_KEY).agg(
        count("*").alias("quotes"),
        *(count_if(match_status == status).alias(status) for status in statuses),
    )


def find_ledger_load_mismatches(ledger: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Return batches that are marked done but not loaded, or loaded but not marked done."""

    def clean_symbols(df: DataFrame) -> DataFrame:
        return df.withColumn("symbol", normalize_symbol("symbol")).filter(
            col("symbol") != ""
        )

    load_counts = (
        clean_symbols(raw_prices).groupBy(*LEDGER_KEY).agg(count("*").alias("raw_rows"))
    )
    is_done = col("is_done").eqNullSafe(True)
    return (
        get_ledger_state(clean_symbols(ledger))
        .join(load_counts, LEDGER_KEY, "full")
        .filter(is_done != isnotnull("raw_rows"))
        .select(
            *LEDGER_KEY,
            when(is_done, "done_not_loaded")
            .otherwise("loaded_not_done")
            .alias("finding"),
            col("status").alias("last_status"),
            coalesce("raw_rows", lit(0)).alias("raw_rows"),
        )
    )
