"""Data quality checks for each layer of the warehouse."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from closebook import schemas
from closebook.functions.keys import normalize_symbol
from closebook.functions.measures import HIGHEST_CLOSE, LOWEST_CLOSE
from closebook.operators import checks
from closebook.operators.checks import (
    RowCheck,
    between,
    not_empty,
    not_null,
    with_layer,
    union_all,
    unique,
)
from closebook.plans.prices import (
    EQUITY_SERIES,
    PRICE_KEY,
    has_required_fields,
    staged_column_expr,
    stage_price_versions,
)
from closebook.session import checkpoint_rows

RAW_CHECKS = with_layer(
    "raw", *map(not_null, ("symbol", "trade_date", "close_px", "run_id"))
)

STAGED_CHECKS = with_layer(
    "staged",
    *map(not_null, ("symbol", "price_date", "close_price", "run_id")),
    not_empty("symbol"),
    between("close_price", LOWEST_CLOSE, HIGHEST_CLOSE),
)

FACT_CHECKS = with_layer(
    "fact",
    *map(not_null, ("price_key", "symbol", "price_date", "close_price", "run_id")),
    unique("price_key"),
)

DIMENSION_CHECKS = with_layer(
    "dimension",
    not_null("stock_key"),
    not_null("symbol"),
    unique("stock_key"),
    unique("symbol"),
)

ACCEPTED_SERIES = ("EQ", "BE", "SM")
WARN_AFTER = timedelta(days=1)
ERROR_AFTER = timedelta(days=3)

CHECK_LABELS = schemas.schema(
    layer=schemas.STRING, column_name=schemas.STRING, check_name=schemas.STRING
)
CHECK_RESULTS = schemas.schema(
    CHECK_LABELS, failures=schemas.LONG, status=schemas.STRING
)

DECLARED_CHECKS = tuple(
    (check.layer, check.column, check.name)
    for check in (*RAW_CHECKS, *STAGED_CHECKS, *FACT_CHECKS, *DIMENSION_CHECKS)
)

FailureCounts = Counter[tuple[str, str, str]]


def check_layers(
    raw: DataFrame, fact: DataFrame, dimension: DataFrame
) -> FailureCounts:
    """Run all checks without failing fast, and count failures by layer, column and check name."""
    layers = [
        (raw, get_raw_row_checks()),
        (fact, FACT_CHECKS),
        (dimension, DIMENSION_CHECKS),
    ]
    counts = union_all(
        checks.count_failures(df, layer_checks) for df, layer_checks in layers
    )
    return Counter(
        {tuple(check_key): failures for *check_key, failures in counts.collect()}
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return each raw row once per failed raw or staged check, with that check's labels."""
    return checks.get_failing_rows(
        raw.select(*schemas.RAW_PRICES.names), get_raw_row_checks()
    )


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass all raw and staged checks."""
    return raw.filter(~checks.fails_any_check(get_raw_row_checks()))


def get_failure_details(raw: DataFrame) -> DataFrame:
    """Return each failing row's identifying columns, normalizing the symbol for staged checks."""
    symbol = when(col("layer") == "raw", col("symbol")).otherwise(
        normalize_symbol("symbol")
    )
    return get_invalid_rows(raw).select(
        "layer",
        "check_name",
        "column_name",
        symbol.alias("symbol"),
        col("trade_date").alias("price_date"),
        col("close_px").alias("close_price"),
        *schemas.LINEAGE.names,
    )


def check_raw_freshness(raw: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    """Check the age of the latest ingestion: warn after one day, error after three."""
    return checks.freshness(raw, "ingested_at", check_times, WARN_AFTER, ERROR_AFTER)


def find_duplicate_prices(raw: DataFrame) -> DataFrame:
    """Return duplicate staged (symbol, date) keys with their distinct load and close counts.

    The counts are computed separately because two distinct counts in one aggregation would expand
    each row into three.
    """
    staged = stage_price_versions(raw)
    load_count = count_distinct("ingested_at").alias("loads")
    duplicates = checks.find_duplicate_keys(staged, PRICE_KEY, load_count)
    conflicts = (
        staged.groupBy(*PRICE_KEY)
        .agg(count_distinct("close_price").alias("distinct_closes"))
        .filter(col("distinct_closes") > 1)
    )
    joined = duplicates.join(conflicts.hint("merge"), list(PRICE_KEY), "left")
    return joined.fillna(1, "distinct_closes")


def find_unknown_series(raw: DataFrame) -> DataFrame:
    """Return unknown staged series codes with their row count, symbol count and run date range."""
    return (
        stage_price_versions(raw)
        .filter(checks.accepted_values("series", ACCEPTED_SERIES).fails())
        .groupBy("series")
        .agg(
            count("*").alias("failures"),
            count_distinct("symbol").alias("symbols"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def find_broken_relationships(
    raw: DataFrame, extracts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return symbols that violate referential integrity.

    Fact symbols must exist in the dimension and the extracts, and ledger symbols in the dimension.
    """
    equity_days = count_distinct(
        when(col("series") == EQUITY_SERIES, col("price_date"))
    )
    dimension = checkpoint_rows(
        stage_price_versions(raw).groupBy("symbol").agg(equity_days.alias("rows"))
    )
    fact = dimension.filter("rows > 0")
    symbol = normalize_symbol("symbol").alias("symbol")
    orphans = {
        "fact_to_dimension": checks.find_orphan_keys(fact, dimension, "symbol", "rows"),
        "fact_to_extracts": checks.find_orphan_keys(
            fact, extracts.select(symbol), "symbol", "rows"
        ),
        "ledger_to_dimension": checks.find_orphan_keys(
            ledger.select(symbol), dimension, "symbol"
        ),
    }
    return union_all(
        df.select(lit(name).alias("relationship"), "*") for name, df in orphans.items()
    )


def get_raw_row_checks() -> list[RowCheck]:
    """Return the raw checks plus the staged checks rewritten for raw rows, to share one scan."""

    def to_raw_check(check: RowCheck) -> RowCheck:
        is_violation = has_required_fields() & check.offends(
            staged_column_expr(check.column)
        )
        return replace(check, offends=lambda _: is_violation)

    return [*RAW_CHECKS, *map(to_raw_check, STAGED_CHECKS)]
