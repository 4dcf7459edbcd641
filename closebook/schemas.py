"""Explicit schemas for the inputs and published models. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PRICE_PAYLOADS = schema(
    payload_id=LONG,
    run_date=DATE,
    requested_symbol=STRING,
    run_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

INDEX_PAYLOADS = schema(
    payload_id=LONG,
    run_date=DATE,
    index_name=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

LEDGER = schema(seq=LONG, run_date=DATE, symbol=STRING, status=STRING, lake_path=STRING)

STOCK_EXTRACTS = schema(
    row_id=LONG,
    snapshot_at=TIMESTAMP,
    symbol=STRING,
    company_name=STRING,
    sector=STRING,
    industry=STRING,
    isin=STRING,
)

RUN_LOGS = schema(line_id=LONG, log_line=STRING)

RAW_RECORD = schema(
    symbol=STRING,
    series=STRING,
    trade_date=DATE,
    open_px=DOUBLE,
    high_px=DOUBLE,
    low_px=DOUBLE,
    prev_close=DOUBLE,
    ltp=DOUBLE,
    close_px=DOUBLE,
    vwap=DOUBLE,
    high_52w=DOUBLE,
    low_52w=DOUBLE,
    volume=LONG,
    turnover=DOUBLE,
    no_of_trades=LONG,
    delivery_volume=LONG,
    pct_delivery=DOUBLE,
    ingested_at=TIMESTAMP,
    run_id=STRING,
)

RAW_PRICES = schema(RAW_RECORD, run_date=DATE)

LAKE = schema(
    schema(payload_id=LONG, run_date=DATE, requested_symbol=STRING), RAW_RECORD
)

MEASURES = schema(
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    vwap=DOUBLE,
    volume=LONG,
    delivery_volume=LONG,
    pct_delivery=DOUBLE,
    no_of_trades=LONG,
    traded_value=DOUBLE,
)

LINEAGE = schema(ingested_at=TIMESTAMP, run_id=STRING)

MONTH = schema(price_year=INT, price_month=INT)

PRICE = schema(schema(symbol=STRING, price_date=DATE), MEASURES, LINEAGE)

STAGED = schema(
    schema(symbol=STRING, series=STRING, price_date=DATE), MEASURES, LINEAGE
)

ENRICHED = schema(
    schema(symbol=STRING, series=STRING, price_date=DATE),
    MONTH,
    MEASURES,
    schema(prev_close_price=DOUBLE, daily_return_pct=DOUBLE, intraday_range=DOUBLE),
    LINEAGE,
)

FACT = schema(
    schema(price_key=STRING, symbol=STRING, price_date=DATE),
    MONTH,
    MEASURES,
    schema(daily_return_pct=DOUBLE, intraday_range=DOUBLE, prev_close_price=DOUBLE),
    LINEAGE,
)

# The stored fact table also keeps the columns used to rank price versions, so a correction can be
# compared with the stored row without rereading the raw table.
VERSIONED_FACT = schema(FACT, run_date=DATE, sent_symbol=STRING)

STOCK_ATTRIBUTES = schema(sector=STRING, industry=STRING, isin=STRING)

STOCK = schema(schema(stock_key=STRING, symbol=STRING), STOCK_ATTRIBUTES)

DIMENSION = schema(STOCK, created_at=TIMESTAMP)

DESCRIBED_DIMENSION = schema(
    STOCK,
    in_extract=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    audit_run_id=STRING,
)

STOCK_HISTORY = schema(
    schema(symbol=STRING),
    STOCK_ATTRIBUTES,
    record_loaded_at=TIMESTAMP,
    scd_id=STRING,
    updated_at=TIMESTAMP,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

NAME_HISTORY = schema(
    symbol=STRING, company_name=STRING, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)

FACT_DRIFT = schema(
    symbol=STRING,
    price_date=DATE,
    difference=STRING,
    changed_columns=STRING,
    stored_close=DOUBLE,
    rebuilt_close=DOUBLE,
    stored_return_pct=DOUBLE,
    rebuilt_return_pct=DOUBLE,
)
