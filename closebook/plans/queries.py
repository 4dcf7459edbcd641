"""Read-only queries for the models and their intermediate steps, over a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from closebook import schemas
from closebook.functions.dates import scheduled_time, year_and_month
from closebook.functions.keys import audit_stamps, surrogate_key
from closebook.operators.merge import get_high_water_mark
from closebook.plans import prices, stocks
from closebook.plans.increments import build_incremental_fact_rows
from closebook.plans.prices import PRICE_KEY
from closebook.sources.inputs import Inputs

BUILT_AT = scheduled_time(date(2024, 4, 1))
BUILD_ID = "build-1"


def drop_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the raw rows that staging rejects: those with a null symbol, date or close."""
    return Inputs(spark, folder).raw_prices.filter(prices.has_required_fields())


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and rename the raw price columns, keeping all series and duplicates."""
    return prices.staged_prices(Inputs(spark, folder).raw_prices)


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw symbol and series pair with its normalized values and row count."""
    return (
        prices.stage_price_versions(Inputs(spark, folder).raw_prices)
        .groupBy("sent_symbol", "sent_series", "symbol", "series")
        .agg(count("*").alias("staged_rows"))
    )


def filter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged ordinary equity rows from which the fact table is built."""
    return prices.filter_equity_series(stage_prices(spark, folder))


def enrich_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return current equity prices with their month, previous close, return and range."""
    return prices.enriched_prices(_read_current_prices(spark, folder))


def prev_close_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with its symbol's previous close, regardless of any gap between dates."""
    return enrich_prices(spark, folder).select(
        *PRICE_KEY, "close_price", "prev_close_price"
    )


def daily_return_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each price's percentage return; null if the previous close is missing or zero."""
    return enrich_prices(spark, folder).select(*PRICE_KEY, "daily_return_pct")


def intraday_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each price's high minus its low."""
    return enrich_prices(spark, folder).select(*PRICE_KEY, "intraday_range")


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trading calendar: each date with its year, month and price count."""
    daily_counts = (
        _read_current_prices(spark, folder)
        .groupBy("price_date")
        .agg(count("*").alias("prices"))
    )
    return daily_counts.withColumns(year_and_month("price_date"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compute surrogate keys for each distinct raw symbol and date pair, including nulls."""
    pairs = Inputs(spark, folder).raw_prices.select("symbol", "trade_date").distinct()
    return pairs.withColumns(
        {
            "stock_key": surrogate_key("symbol"),
            "price_key": surrogate_key("symbol", "trade_date"),
        }
    )


def distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct staged symbols across all series."""
    return stocks.get_staged_symbols(Inputs(spark, folder).raw_prices)


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged symbols with audit columns for the build time and ID."""
    return distinct_symbols(spark, folder).withColumns(audit_stamps(BUILT_AT, BUILD_ID))


def high_water_mark_filter(
    spark: SparkSession, folder: str, loaded_through: date = date(2024, 2, 29)
) -> DataFrame:
    """Return enriched prices after the high-water mark of the runs through ``loaded_through``."""
    raw = Inputs(spark, folder).raw_prices
    loaded = prices.get_equity_versions(raw.filter(col("run_date") <= loaded_through))
    new_rows = build_incremental_fact_rows(
        raw, [get_high_water_mark(loaded, "price_date")], step=lit(0)
    )
    return new_rows.withColumn("series", lit(prices.EQUITY_SERIES)).select(
        *schemas.ENRICHED.names
    )


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each price to the sector, industry and ISIN that were valid on its date."""
    versions = stocks.build_stock_versions(Inputs(spark, folder).stock_extracts)
    return stocks.with_classification(
        _read_current_prices(spark, folder), versions
    ).select(*PRICE_KEY, "close_price", *schemas.STOCK_ATTRIBUTES.names, "valid_from")


def scd2_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return SCD2 versions closed by a hard delete, with the time the stock reappeared, if any."""
    return stocks.find_hard_deletes(
        stocks.build_stock_versions(Inputs(spark, folder).stock_extracts)
    )


def security_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve one identity per company across symbol and ISIN changes."""
    return stocks.group_linked_symbols(Inputs(spark, folder).stock_extracts)


def _read_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prices.get_current_prices(Inputs(spark, folder).raw_prices)
