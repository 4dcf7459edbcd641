"""Publish a warehouse as a database for any session that shares the catalog.

The views are not materialized and reference the raw table's root directory, not its files or
partitions. They therefore reflect later loads without being republished or refreshed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, max_by

from closebook import schemas
from closebook.operators.checks import union_all
from closebook.plans.prices import EQUITY_SERIES, VERSION
from closebook.sources.literals import create_empty_df
from closebook.sources.locations import Location
from closebook.sources.tables import Table
from closebook.warehouse.layout import Warehouse

LAYERS = {
    "raw": ("table", "raw_prices"),
    "staged": ("view", "staged_prices"),
    "enriched": ("view", "enriched_prices"),
    "fact": ("table", "daily_prices"),
    "dimension": ("table", "stocks"),
}

_STAGED_VERSIONS_SQL = """
SELECT
    upper(trim(symbol)) AS symbol, trim(series) AS series, trade_date AS price_date,
    open_px AS open_price, high_px AS high_price, low_px AS low_price, close_px AS close_price,
    turnover AS traded_value, symbol AS sent_symbol, * EXCEPT (symbol, series)
FROM {raw}
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_px IS NOT NULL
"""

_ENRICHED_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, price_date ORDER BY {" DESC, ".join(VERSION)} DESC, folder_symbol DESC
    ) AS place
    FROM ({_STAGED_VERSIONS_SQL})
    WHERE series = '{EQUITY_SERIES}'
),
linked AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_price
    FROM ranked
    WHERE place = 1
)
SELECT
    *, year(price_date) AS price_year, month(price_date) AS price_month,
    round(try_divide(close_price - prev_close_price, prev_close_price) * 100, 4)
        AS daily_return_pct,
    high_price - low_price AS intraday_range
FROM linked
"""


def get_published_name(database: str, layer: str) -> str:
    """Return the qualified name of a layer's table or view."""
    return f"{_quote_identifier(database)}.{LAYERS[layer][1]}"


def publish(warehouse: Warehouse, database: str) -> None:
    """Create the raw, staged and enriched views, and register the fact and dimension tables."""
    spark = warehouse.spark
    raw_view = get_published_name(database, "raw")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :root",
        {"root": str(warehouse.fact.root_location)},
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {raw_view} AS {' UNION ALL '.join(_build_raw_queries(warehouse))}"
    )
    for layer, schema, query in (
        ("staged", schemas.STAGED, _STAGED_VERSIONS_SQL),
        ("enriched", schemas.ENRICHED, _ENRICHED_SQL),
    ):
        spark.sql(
            f"CREATE OR REPLACE VIEW {get_published_name(database, layer)} AS "
            f"SELECT {', '.join(schema.names)} FROM ({query.format(raw=raw_view)})"
        )
    _register_external_table(warehouse.fact, get_published_name(database, "fact"))
    _register_external_table(
        warehouse.dimension, get_published_name(database, "dimension")
    )


def get_layer_sizes(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, distinct symbol count and date range of each published layer."""
    date_cols = {"raw": col("trade_date"), "dimension": lit(None).cast("date")}
    return union_all(
        spark.table(get_published_name(database, layer)).agg(
            lit(layer).alias("layer"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.min(date_cols.get(layer, "price_date")).alias("first_date"),
            F.max(date_cols.get(layer, "price_date")).alias("last_date"),
        )
        for layer, (kind, _) in LAYERS.items()
    )


def get_layer_stats_by_symbol(spark: SparkSession, database: str) -> DataFrame:
    """Return per-layer stats for each staged symbol, showing how far the tables lag the views."""

    def summarize_layer(layer: str, **latest_cols: str) -> DataFrame:
        latest_exprs = (
            max_by(column, "price_date").alias(name)
            for name, column in latest_cols.items()
        )
        df = spark.table(get_published_name(database, layer))
        return df.groupBy("symbol").agg(
            count("*").alias(f"{layer}_rows"), *latest_exprs
        )

    view_cols = {
        "view_date": "price_date",
        "view_close": "close_price",
        "view_return_pct": "daily_return_pct",
    }
    fact_cols = {"fact_date": "price_date", "fact_close": "close_price"}
    count_cols = ["staged_rows", "enriched_rows", "fact_rows"]
    return (
        summarize_layer("staged")
        .join(summarize_layer("enriched", **view_cols), "symbol", "left")
        .join(summarize_layer("fact", **fact_cols), "symbol", "left")
        .join(summarize_layer("dimension"), "symbol", "left")
        .withColumn("in_dimension", isnotnull("dimension_rows"))
        .fillna(0, count_cols)
        .select("symbol", *count_cols, "in_dimension", *view_cols, *fact_cols)
    )


def _build_raw_queries(warehouse: Warehouse) -> list[str]:
    """Build a query for the loaded raw rows, and another for the earlier raw rows if any exist."""
    spark, raw = warehouse.spark, warehouse.raw
    if not raw.exists():
        # The view infers its schema from a file, so one must exist before the first load.
        empty_df = create_empty_df(spark, raw.schema).drop("run_date")
        Table(
            spark, raw.root, f"{raw.name}/run_date=1970-01-01", empty_df.schema
        ).append(empty_df)
    symbol_expr_by_path = {str(raw.location): "folder_symbol"}
    if warehouse.earlier_path:
        symbol_expr_by_path[str(Location.of(spark, warehouse.earlier_path))] = "NULL"
    elif warehouse.earlier_raw is not None:
        earlier_table = Table(spark, raw.root, "earlier_raw_prices", schemas.RAW_PRICES)
        earlier_table.overwrite(warehouse.earlier_raw)
        symbol_expr_by_path[str(earlier_table.location)] = "NULL"
    empty_df = ", ".join(
        f"{field.name}::{field.dataType.simpleString()} AS {field.name}"
        for field in schemas.RAW_PRICES
    )
    return [
        f"SELECT {empty_df}, {symbol_expr} AS folder_symbol FROM parquet.{_quote_identifier(path)}"
        for path, symbol_expr in symbol_expr_by_path.items()
    ]


def _register_external_table(table: Table, name: str) -> None:
    """Register an external table in the catalog, or refresh it if it already exists."""
    catalog = table.spark.catalog
    if not catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        table.spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION :path",
            {"path": str(table.location)},
        )
    if table.partition_by:
        table.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    catalog.refreshTable(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
