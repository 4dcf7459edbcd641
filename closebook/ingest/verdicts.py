"""All-or-nothing validation of price payloads.

Each payload is one row, and its records are filtered, validated and deduplicated within that row.
This is stateless and needs no shuffle, so it works the same in batch and streaming and keeps
payloads isolated from each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from closebook import schemas
from closebook.functions.dates import lookback_start
from closebook.functions.parsing import let
from closebook.ingest.records import raw_columns, parse_records, typed_field
from closebook.plans.prices import EQUITY_SERIES

ACCEPTED = "accepted"
EMPTY = "empty"
REJECTED = "rejected"
UNREADABLE = "unreadable"
MISSING = "missing"
FAILURES = (MISSING, UNREADABLE, REJECTED)

BATCH_KEY = ("run_date", "requested_symbol")
COUNTS = ("records_sent", "rows_read", "bad_rows", "rows_kept")

QUARANTINE_SCHEMA = schemas.schema(
    payload_id=schemas.LONG,
    run_date=schemas.DATE,
    requested_symbol=schemas.STRING,
    outcome=schemas.STRING,
    reason=schemas.STRING,
    resolved_by=schemas.LONG,
)


def was_requested(trade_date: Column, series: Column) -> Column:
    """Check whether a record is in the requested year and series. Nulls count as a match."""
    in_lookback = trade_date.between(lookback_start("run_date"), col("run_date"))
    return coalesce(in_lookback & (trim(series) == EQUITY_SERIES), lit(True))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each payload, replacing its body with ``outcome``, row counts and ``kept`` records.

    A payload is rejected if any requested record lacks a symbol, date or close. Accepted payloads
    are deduplicated by symbol and date, keeping the first record. ``distinct_rows`` is the
    deduplicated count regardless of the outcome.
    """
    result = let(
        parse_records(col("body")),
        lambda records: let(
            _extract_requested_keys(records),
            lambda keys: _build_validation_result(records, keys),
        ),
    )
    # Use a generator to block predicate pushdown, which would parse the body again.
    return payloads.select("*", inline(array(result))).drop("body")


def explode_kept_records(validated: DataFrame) -> DataFrame:
    """Explode ``kept`` into one row per ``record``, with its position ``pos`` in the payload."""
    return validated.select(
        "payload_id", *BATCH_KEY, "run_id", "fetched_at", inline("kept")
    )


def lake_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows of accepted payloads, ready to write to the lake."""
    return explode_kept_records(validated).select(
        "payload_id", *BATCH_KEY, *raw_columns()
    )


def build_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Build an unresolved quarantine row with an actionable reason for each failed payload."""
    outcome = col("outcome")
    status = coalesce(col("http_status").cast("string"), lit("none"))
    rejection_template = "%d of %d records lack a symbol, a date or a close"
    reason = (
        when(outcome == MISSING, "no payload has landed")
        .when(
            outcome == REJECTED,
            format_string(rejection_template, "bad_rows", "rows_read"),
        )
        .otherwise(
            concat(lit("the body is no JSON list of records; HTTP status "), status)
        )
    )
    return validated.filter(outcome.isin(*FAILURES)).select(
        "payload_id",
        *BATCH_KEY,
        "outcome",
        reason.alias("reason"),
        lit(None).cast("long").alias("resolved_by"),
    )


def with_resolutions(failures: DataFrame, validated: DataFrame) -> DataFrame:
    """Deduplicate failures and set ``resolved_by`` if the batch has a later successful payload."""
    latest_successful = (
        validated.filter(~col("outcome").isin(*FAILURES))
        .groupBy(*BATCH_KEY)
        .agg(F.max("payload_id").alias("sound_id"))
    )
    is_later = isnull("payload_id") | (col("sound_id") > col("payload_id"))
    resolution = coalesce(F.min("resolved_by"), F.min(when(is_later, col("sound_id"))))
    return (
        failures.join(latest_successful, list(BATCH_KEY), "left")
        .groupBy("payload_id", *BATCH_KEY, "outcome", "reason")
        .agg(resolution.alias("resolved_by"))
    )


def _extract_requested_keys(records: Column) -> Column:
    """Extract each requested record's validation fields, sorted so duplicates follow the first."""

    def build_key(record: Column, pos: Column) -> Column:
        return struct(
            struct(
                typed_field(record, "symbol"), typed_field(record, "trade_date")
            ).alias("id"),
            pos.alias("pos"),
            typed_field(record, "series"),
            typed_field(record, "close_px"),
        )

    keys = transform(records, build_key)
    return sort_array(
        F.filter(keys, lambda k: was_requested(k["id"]["trade_date"], k["series"]))
    )


def _build_validation_result(records: Column, keys: Column) -> Column:
    def is_incomplete(key: Column) -> Column:
        symbol = key["id"]["symbol"]
        trade_date = key["id"]["trade_date"]
        return symbol.isNull() | trade_date.isNull() | key["close_px"].isNull()

    def is_first_occurrence(key: Column, index: Column) -> Column:
        return ~key["id"].eqNullSafe(get(keys, index - 1)["id"])

    def with_record(key: Column) -> Column:
        return struct(key["pos"].alias("pos"), records[key["pos"]].alias("record"))

    def count(items: Column) -> Column:
        return coalesce(array_size(items), lit(0)).cast("long")

    bad_rows = count(F.filter(keys, is_incomplete))
    distinct_keys = F.filter(keys, is_first_occurrence)
    accepted_keys = when(bad_rows == 0, distinct_keys)
    outcome = (
        when(records.isNull(), UNREADABLE)
        .when(count(keys) == 0, EMPTY)
        .when(bad_rows > 0, REJECTED)
        .otherwise(ACCEPTED)
    )
    return struct(
        outcome.alias("outcome"),
        count(records).alias("records_sent"),
        count(keys).alias("rows_read"),
        bad_rows.alias("bad_rows"),
        count(distinct_keys).alias("distinct_rows"),
        count(accepted_keys).alias("rows_kept"),
        transform(accepted_keys, with_record).alias("kept"),
    )
