"""Transformations from raw rows to the daily price fact table.

The raw table holds every fetch of every price, so it can be heavily skewed towards one symbol or
even one price. ``get_current_prices`` removes that skew: it drops duplicates within each task, then
shuffles by symbol and date. Downstream, a symbol has at most one row per calendar day, which makes
this library's per-symbol windows safe at any scale.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, lag, log, trim

from closebook import schemas
from closebook.functions.dates import year_and_month
from closebook.functions.keys import normalize_symbol, surrogate_key
from closebook.functions.measures import (
    HIGHEST_CLOSE,
    LOWEST_CLOSE,
    daily_return,
    percent_change,
    price_range,
)
from closebook.operators.dedup import latest_per_key

EQUITY_SERIES = "EQ"
PRICE_KEY = ("symbol", "price_date")

# Versions of a price are ordered by these columns, and the highest takes precedence.
VERSION = ("ingested_at", "run_date", "run_id", "sent_symbol")

_RAW_COLUMN_NAMES = {
    "sent_symbol": "symbol",
    "sent_series": "series",
    "price_date": "trade_date",
    "open_price": "open_px",
    "high_price": "high_px",
    "low_price": "low_px",
    "feed_prev_close": "prev_close",
    "close_price": "close_px",
    "traded_value": "turnover",
}


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by price date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def has_required_fields() -> Column:
    """Check that the raw symbol, date and close are not null. Blank symbols and NaN closes pass."""
    return isnotnull("symbol") & isnotnull("trade_date") & isnotnull("close_px")


def staged_column_expr(column: str) -> Column:
    """Return the expression that derives a staged column from a raw row."""
    if column == "symbol":
        return normalize_symbol(column)
    return (
        trim(column)
        if column == "series"
        else col(_RAW_COLUMN_NAMES.get(column, column))
    )


def stage_price_versions(raw: DataFrame) -> DataFrame:
    """Add staged columns to the rows with all required fields, keeping the raw-only columns."""
    columns = ("symbol", "series", *_RAW_COLUMN_NAMES)
    return raw.filter(has_required_fields()).withColumns(
        {name: staged_column_expr(name) for name in columns}
    )


def staged_prices(raw: DataFrame) -> DataFrame:
    """Build the staged model: clean and rename columns, keeping all series and duplicates."""
    return stage_price_versions(raw).selectExpr(*schemas.STAGED.names)


def filter_equity_series(staged: DataFrame) -> DataFrame:
    """Keep ordinary equity rows. The match is case-sensitive, and null series are dropped."""
    return staged.filter(col("series") == EQUITY_SERIES)


def get_equity_versions(raw: DataFrame) -> DataFrame:
    """Return all loaded versions of each equity price."""
    return filter_equity_series(stage_price_versions(raw))


def get_version_columns(raw: DataFrame) -> list[str]:
    """Return the ordering columns that determine the latest version of a price.

    For imported rows, ties are broken by the highest ``folder_symbol``.
    """
    return [*VERSION, *{"folder_symbol"}.intersection(raw.columns)]


def get_current_prices(raw: DataFrame) -> DataFrame:
    """Return the latest equity price version for each symbol and date."""
    return latest_per_key(get_equity_versions(raw), PRICE_KEY, get_version_columns(raw))


def deduplicate_by_series(raw: DataFrame) -> DataFrame:
    """Return the staged model deduplicated to the latest version per symbol, date and series."""
    latest = latest_per_key(stage_price_versions(raw), [*PRICE_KEY, "series"], VERSION)
    return latest.selectExpr(*schemas.STAGED.names)


def with_previous_close(prices: DataFrame) -> DataFrame:
    """Add the symbol's previous close, regardless of any gap between dates."""
    return prices.withColumn(
        "prev_close_price", lag("close_price").over(symbol_window())
    )


def with_derived_columns(prices: DataFrame) -> DataFrame:
    """Add the surrogate key, year, month, return and range to prices with a previous close."""
    return prices.withColumns(
        {
            "price_key": surrogate_key(*PRICE_KEY),
            **year_and_month("price_date"),
            "daily_return_pct": daily_return(
                col("close_price"), col("prev_close_price")
            ),
            "intraday_range": price_range(col("high_price"), col("low_price")),
        }
    )


def enriched_prices(prices: DataFrame) -> DataFrame:
    """Build the enriched model from deduplicated equity prices."""
    return with_derived_columns(with_previous_close(prices)).selectExpr(
        *schemas.ENRICHED.names
    )


def to_fact_rows(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert prices that already have a previous close to the stored fact schema."""
    return with_derived_columns(prices).selectExpr(
        *schemas.VERSIONED_FACT.names, *extra_cols
    )


def build_daily_fact(raw: DataFrame) -> DataFrame:
    """Build the full fact table, with one row per stock and trading day."""
    return to_fact_rows(with_previous_close(get_current_prices(raw)))


def select_published_columns(fact: DataFrame) -> DataFrame:
    """Select the published fact columns, omitting those used only to rank versions."""
    return fact.selectExpr(*schemas.FACT.names)


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep prices with a non-blank symbol and a close within the valid range."""
    is_valid_close = col("close_price").between(LOWEST_CLOSE, HIGHEST_CLOSE)
    return prices.filter((col("symbol") != "") & is_valid_close)


def sound_prices(raw: DataFrame) -> DataFrame:
    """Return valid current prices. Using ``filter_valid_prices`` on a stored fact is cheaper."""
    return filter_valid_prices(get_current_prices(raw))


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the unrounded ``return_pct`` and ``log_return``; null on a symbol's first price."""
    close = col("close_price")
    prev_close = col("prev_close_price")
    return with_previous_close(prices).withColumns(
        {
            "return_pct": percent_change(close, prev_close),
            "log_return": log(close / prev_close),
        }
    )


def returns(prices: DataFrame) -> DataFrame:
    """Compute returns and drop the rows with no previous close."""
    return with_returns(prices).filter(isnotnull("prev_close_price"))
