"""Schema drift detection for the price feed.

Without it, a renamed optional key would silently be parsed as null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    octet_length,
    posexplode_outer,
    reverse,
    when,
)

from closebook.functions.parsing import data_entries, parse_object
from closebook.ingest.records import KNOWN_KEYS
from closebook.operators.joins import broadcast_daily_table
from closebook.session import checkpoint_rows
from closebook.sources.inputs import Payloads


def profile_payload_keys(payloads: DataFrame) -> DataFrame:
    """Profile each record key per run date: coverage, blank count and whether it is known."""
    records = data_entries(
        parse_object(col("body"), "data: array<map<string, string>>")
    )
    is_blank = isnull("value") | col("value").isin("", "-")
    key_counts = checkpoint_rows(
        payloads.select("run_date", explode(records).alias("record"))
        .select("run_date", posexplode_outer(_deduplicate_map_keys(col("record"))))
        .groupBy("run_date", col("key").alias("record_key"))
        .agg(
            count("*").alias("records_with_key"),
            count_if(is_blank).alias("blank_values"),
            count_if(coalesce("pos", lit(0)) == 0).alias("records_begun"),
        )
    )
    daily_totals = key_counts.groupBy("run_date").agg(
        F.sum("records_begun").alias("records")
    )
    return (
        key_counts.filter(isnotnull("record_key"))
        .join(broadcast_daily_table(daily_totals), "run_date")
        .select(
            "run_date",
            "record_key",
            "records_with_key",
            "blank_values",
            (col("records_with_key") / col("records")).alias("coverage"),
            col("record_key").isin(*KNOWN_KEYS).alias("is_known"),
            F.min("run_date")
            .over(Window.partitionBy("record_key"))
            .alias("first_seen"),
        )
    )


def _deduplicate_map_keys(record: Column) -> Column:
    """Keep the last value for each key, since a map parsed from JSON can have duplicate keys."""
    keys, size = map_keys(record), F.size(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size - index,
    )
    has_unique_keys = F.size(array_distinct(keys)) == size
    return when(has_unique_keys, record).otherwise(map_from_entries(last_entries))


def build_payload_inventory(payloads: Payloads) -> DataFrame:
    """List each payload's request metadata, body size, MD5 hash and, if parseable, entry count."""
    indexes = payloads.indexes.selectExpr(
        "*", "'index' AS feed", "index_name AS requested"
    )
    prices = payloads.prices.selectExpr(
        "*", "'price' AS feed", "requested_symbol AS requested"
    )
    entries = data_entries(
        parse_object(col("body"), "data: array<struct<symbol: string>>")
    )
    return indexes.unionByName(prices, allowMissingColumns=True).select(
        "feed",
        "payload_id",
        "run_date",
        "requested",
        "run_id",
        "fetched_at",
        "http_status",
        octet_length("body").cast("long").alias("body_bytes"),
        md5("body").alias("body_md5"),
        array_size(entries).cast("long").alias("entries"),
    )
