"""Parsing of price payload records and mapping of their keys to the raw columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from closebook import schemas
from closebook.functions.parsing import (
    data_entries,
    parse_date,
    parse_double,
    parse_long,
    parse_object,
)

# Primary and fallback source keys for each text column.
TEXT_KEYS = {
    "symbol": ("CH_SYMBOL", "symbol"),
    "series": ("CH_SERIES", "series"),
    "trade_date": ("CH_TIMESTAMP", "mTIMESTAMP"),
}

# Source key for each numeric column.
NUMBER_KEYS = {
    "open_px": "CH_OPENING_PRICE",
    "high_px": "CH_TRADE_HIGH_PRICE",
    "low_px": "CH_TRADE_LOW_PRICE",
    "prev_close": "CH_PREVIOUS_CLS_PRICE",
    "ltp": "CH_LAST_TRADED_PRICE",
    "close_px": "CH_CLOSING_PRICE",
    "vwap": "VWAP",
    "high_52w": "CH_52WEEK_HIGH_PRICE",
    "low_52w": "CH_52WEEK_LOW_PRICE",
    "volume": "CH_TOT_TRADED_QTY",
    "turnover": "CH_TOT_TRADED_VAL",
    "no_of_trades": "CH_TOTAL_TRADES",
    "delivery_volume": "COP_DELIV_QTY",
    "pct_delivery": "COP_DELIV_PERC",
}

KNOWN_KEYS = (
    *(key for keys in TEXT_KEYS.values() for key in keys),
    *NUMBER_KEYS.values(),
)


def parse_records(body: Column) -> Column:
    """Parse a body into records with the known keys as strings; null if the body is malformed."""
    fields = ", ".join(f"`{key}`: string" for key in KNOWN_KEYS)
    return data_entries(parse_object(body, f"data: array<struct<{fields}>>"))


def text_field(record: Column, column: str) -> Column:
    """Read a column from its primary source key, or its fallback if the value is null or empty."""
    primary, fallback = TEXT_KEYS[column]
    return when(record[primary] != "", record[primary]).otherwise(record[fallback])


def typed_field(record: Column, column: str) -> Column:
    """Parse a raw column from a record as its declared type; null if missing or invalid."""
    data_type = schemas.RAW_RECORD[column].dataType
    if column in NUMBER_KEYS:
        parse = parse_long if data_type == schemas.LONG else parse_double
        return parse(record[NUMBER_KEYS[column]]).alias(column)
    text = text_field(record, column)
    return (parse_date(text) if data_type == schemas.DATE else text).alias(column)


def lineage_columns() -> list[Column]:
    """Return the lineage columns that trace a row to its fetch and run."""
    return [col("fetched_at").alias("ingested_at"), col("run_id")]


def raw_columns() -> list[Column]:
    """Return the raw column expressions for rows with a ``record`` and its payload's columns."""
    record = col("record")
    return [
        typed_field(record, name) for name in (*TEXT_KEYS, *NUMBER_KEYS)
    ] + lineage_columns()


def explode_records(payloads: DataFrame) -> DataFrame:
    """Explode each parseable payload into one row per ``record``, with its position ``pos``."""
    records = posexplode(parse_records(col("body"))).alias("pos", "record")
    return payloads.select("*", records).drop("body")


def extract_typed_records(payloads: DataFrame) -> DataFrame:
    """Map every record to the typed raw columns, without filtering or trimming."""
    return explode_records(payloads).select("payload_id", "pos", *raw_columns())
