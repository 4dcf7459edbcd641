"""The stock dimension, its SCD2 history, and entity resolution across symbol changes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    nullif,
    struct,
    unix_micros,
    when,
)

from closebook import schemas
from closebook.functions.dates import at_run_time
from closebook.functions.keys import audit_stamps, normalize_symbol, surrogate_key
from closebook.operators.components import connected_components
from closebook.operators.dedup import latest_per_key
from closebook.operators.history import Scd2Spec, valid_at
from closebook.operators.joins import skew_join
from closebook.plans.prices import stage_price_versions
from closebook.session import checkpoint_rows

ATTRIBUTES = tuple(schemas.STOCK_ATTRIBUTES.names)
STOCK_SCD2_SPEC = Scd2Spec(keys=["symbol"], at="snapshot_at", tracked=ATTRIBUTES)
NAME_SCD2_SPEC = Scd2Spec(keys=["symbol"], at="snapshot_at", tracked=["company_name"])


def get_staged_symbols(raw: DataFrame) -> DataFrame:
    """Return the distinct staged symbols across all series."""
    return stage_price_versions(raw).select("symbol").distinct()


def build_stock_dimension(raw: DataFrame, built_at: datetime) -> DataFrame:
    """Build one row per staged symbol. Attributes are null because the price feed has none."""
    return get_staged_symbols(raw).select(
        surrogate_key("symbol").alias("stock_key"),
        "symbol",
        *(lit(None).cast("string").alias(name) for name in ATTRIBUTES),
        lit(built_at).alias("created_at"),
    )


def deduplicate_extracts(extracts: DataFrame) -> DataFrame:
    """Keep the last row per extract and symbol. Rows with a null or blank symbol are dropped."""
    valid_rows = extracts.withColumn("symbol", normalize_symbol("symbol")).filter(
        col("symbol") != ""
    )
    return latest_per_key(valid_rows, ["symbol", "snapshot_at"], ["row_id"])


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows of the latest extract."""
    latest_snapshot_at = extracts.agg(F.max("snapshot_at")).scalar()
    return extracts.filter(col("snapshot_at") == latest_snapshot_at)


def described_dimension(
    raw: DataFrame, extracts: DataFrame, built_at: datetime, build_id: str
) -> DataFrame:
    """Build the stock dimension with audit columns and attributes from the latest extract."""
    latest_extract = deduplicate_extracts(get_latest_extract(extracts))
    return (
        get_staged_symbols(raw)
        .join(latest_extract, "symbol", "left")
        .withColumns(
            {
                "stock_key": surrogate_key("symbol"),
                "in_extract": isnotnull("snapshot_at"),
                **audit_stamps(built_at, build_id),
            }
        )
        .select(*schemas.DESCRIBED_DIMENSION.names)
    )


def build_stock_versions(extracts: DataFrame) -> DataFrame:
    """Build the SCD2 versions of each stock's attributes, with their validity intervals."""
    return STOCK_SCD2_SPEC.versions(deduplicate_extracts(extracts), extracts).drop(
        "observations"
    )


def find_hard_deletes(versions: DataFrame) -> DataFrame:
    """Find versions closed with no immediate successor, and when the stock reappeared, if ever."""
    next_start = lead("valid_from").over(
        Window.partitionBy("symbol").orderBy("valid_from")
    )
    return versions.withColumn("returned_at", next_start).filter(
        ~col("valid_to").eqNullSafe(col("returned_at"))
    )


def get_name_changes(versions: DataFrame) -> DataFrame:
    """Return each company name version with its previous name and end reason."""
    window = Window.partitionBy("symbol").orderBy("valid_from")
    has_successor = lead("valid_from").over(window) == col("valid_to")
    reason = when(has_successor, "renamed").when(isnotnull("valid_to"), "removed")
    return versions.select(
        "symbol",
        "company_name",
        lag("company_name").over(window).alias("previous_name"),
        "valid_from",
        "valid_to",
        reason.alias("end_reason"),
    )


def as_history_rows(versions: DataFrame) -> DataFrame:
    """Convert versions to the stock history schema. ``scd_id`` is deterministic across runs."""
    valid_from = col("valid_from")
    return versions.withColumns(
        {
            "record_loaded_at": valid_from,
            "scd_id": surrogate_key("symbol", unix_micros(valid_from)),
            "updated_at": valid_from,
        }
    ).select(*schemas.STOCK_HISTORY.names)


def with_classification(prices: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each price to the stock version that was valid at that day's scheduled run time."""
    condition = (col("symbol") == col("stock")) & valid_at(at_run_time("price_date"))
    return prices.join(
        versions.withColumnRenamed("symbol", "stock"), condition, "left"
    ).drop("stock")


def group_linked_symbols(extracts: DataFrame) -> DataFrame:
    """Group symbols that are linked, directly or transitively, by a shared ISIN.

    Each symbol is linked only to the minimum symbol of each of its ISINs, so the edge count stays
    linear rather than quadratic when thousands of symbols share an ISIN.
    """
    symbol_isins = checkpoint_rows(
        deduplicate_extracts(extracts)
        .groupBy("symbol", nullif("isin", lit("")).alias("isin"))
        .agg(F.max("snapshot_at").alias("last_seen"))
    )
    anchors = (
        symbol_isins.dropna(subset="isin")
        .groupBy("isin")
        .agg(F.min("symbol").alias("anchor"))
    )
    edges = skew_join(symbol_isins, anchors, ["isin"])
    components = connected_components(edges, "symbol", "anchor")
    members = symbol_isins.join(
        components, col("symbol") == col("node"), "left"
    ).withColumn("family_id", coalesce("component", "symbol"))
    latest_first = struct(-unix_micros("last_seen"), "symbol")
    families = members.groupBy("family_id").agg(
        count_distinct("symbol").alias("family_symbols"),
        count_distinct("isin").alias("family_isins"),
        min_by("symbol", latest_first).alias("current_symbol"),
    )
    symbols = members.select("symbol", "family_id").distinct()
    return skew_join(symbols, families, ["family_id"]).select(
        "symbol", *families.columns
    )
