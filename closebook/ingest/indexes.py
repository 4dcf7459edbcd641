"""Extraction of constituents, quotes and membership history from index payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    posexplode,
    struct,
    transform,
    when,
)

from closebook.functions.keys import normalize_symbol
from closebook.functions.parsing import (
    data_entries,
    json_member,
    json_number,
    let,
    parse_date_of_time,
    parse_double,
    parse_long,
    parse_object,
)
from closebook.operators.dedup import latest_per_key
from closebook.operators.history import Scd2Spec

RUN_KEY = ("run_date", "index_name")
MEMBERSHIP = Scd2Spec(
    keys=["index_name", "symbol"], at="run_date", scope=["index_name"]
)

# Priority that identifies a member entry. The entry for the index itself uses a different value.
_MEMBER_PRIORITY = 0

# Maps each quote column to its source key and parser.
_QUOTE_FIELDS = {
    "quote_date": ("lastUpdateTime", parse_date_of_time),
    "open_price": ("open", parse_double),
    "high_price": ("dayHigh", parse_double),
    "low_price": ("dayLow", parse_double),
    "last_price": ("lastPrice", parse_double),
    "prev_close": ("previousClose", parse_double),
    "volume": ("totalTradedVolume", parse_long),
    "traded_value": ("totalTradedValue", parse_double),
    "change_365d_pct": ("perChange365d", parse_double),
}


def extract_member_symbols(body: Column) -> Column:
    """Return an array with the symbol of each entry in the body, using null for non-members."""
    document = parse_object(
        body, "data: array<struct<priority: variant, symbol: string>>"
    )
    return transform(data_entries(document), _member_symbol)


def extract_constituents(payloads: DataFrame) -> DataFrame:
    """Extract each run's members from its latest payload, even if that payload failed.

    Symbols are extracted before deduplication to avoid shuffling the payload bodies.
    """
    symbol_lists = payloads.select(
        *RUN_KEY, "payload_id", extract_member_symbols(col("body")).alias("symbols")
    )
    return (
        latest_per_key(symbol_lists, RUN_KEY, ["payload_id"])
        .select(*RUN_KEY, posexplode("symbols").alias("pos", "symbol"))
        .filter(isnotnull("symbol"))
    )


def extract_member_quotes(payloads: DataFrame) -> DataFrame:
    """Extract typed member quotes and the index level from each run's latest payload.

    Bodies are pruned to the quote fields before deduplication.
    """
    quote_fields_ddl = ", ".join(f"{key}: string" for key, _ in _QUOTE_FIELDS.values())
    document = parse_object(
        col("body"),
        "metadata: string, "
        f"data: array<struct<priority: variant, symbol: string, series: string, {quote_fields_ddl}>>",
    )

    def extract_snapshot(parsed: Column) -> Column:
        members = transform(
            data_entries(parsed),
            lambda entry: when(
                _member_symbol(entry).isNotNull(), entry.dropFields("priority")
            ),
        )
        level = let(json_member(parsed["metadata"], "last"), parse_double)
        return struct(level.alias("index_last"), members.alias("members"))

    snapshots = payloads.select(
        *RUN_KEY, "payload_id", let(document, extract_snapshot).alias("of")
    )
    entry = col("entry")
    return (
        latest_per_key(snapshots, RUN_KEY, ["payload_id"])
        .select(
            *RUN_KEY, "of.index_last", posexplode("of.members").alias("pos", "entry")
        )
        .filter(entry.isNotNull())
        .select(
            *RUN_KEY,
            "pos",
            "entry.symbol",
            "entry.series",
            *(
                parse(entry[key]).alias(name)
                for name, (key, parse) in _QUOTE_FIELDS.items()
            ),
            "index_last",
        )
    )


def build_membership_intervals(payloads: DataFrame) -> DataFrame:
    """Build SCD Type 2 membership intervals for each index and stock.

    Only snapshots with at least one member count, so a failed fetch never closes an interval.
    """
    members = extract_constituents(payloads).select(
        *RUN_KEY, normalize_symbol("symbol").alias("symbol")
    )
    return MEMBERSHIP.versions(members.distinct(), members)


def get_current_members(payloads: DataFrame) -> DataFrame:
    """Return the members of each index as of its latest non-empty snapshot."""
    return (
        build_membership_intervals(payloads)
        .filter(isnull("valid_to"))
        .select("index_name", "symbol")
    )


def _member_symbol(entry: Column) -> Column:
    return when(json_number(entry["priority"]) == _MEMBER_PRIORITY, entry["symbol"])
