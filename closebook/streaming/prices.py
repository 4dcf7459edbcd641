"""Streaming versions of the price jobs, and a tracker for the latest closing prices.

None of them uses a watermark, so late-arriving prices and corrections are always processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lag, lead
from pyspark.sql.streaming import DataStreamWriter

from closebook import schemas
from closebook.functions.measures import percent_change
from closebook.ingest.lake import Lake
from closebook.ingest.verdicts import (
    validate_payloads,
    lake_rows,
    build_quarantine_rows,
)
from closebook.operators.dedup import latest_per_key, top_n_per_key
from closebook.plans.prices import (
    PRICE_KEY,
    VERSION,
    symbol_window,
    get_equity_versions,
    with_previous_close,
)
from closebook.session import checkpoint_rows
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write
from closebook.streaming.landing import stream_landing_files
from closebook.streaming.sinks import foreach_batch, publish_each_batch
from closebook.warehouse.fact import restate_fact
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.loading import load_files


def ingest_continuously(payloads: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append rows from valid payloads to the lake and quarantine invalid payloads."""

    def build_writes(batch: DataFrame) -> list[Write]:
        validated = checkpoint_rows(validate_payloads(batch))
        return [
            Write(lake.prices, WriteMode.APPEND, lake_rows(validated)),
            Write(lake.quarantine, WriteMode.APPEND, build_quarantine_rows(validated)),
        ]

    return publish_each_batch(payloads, lake.prices, build_writes)


def load_continuously(lake: Table, warehouse: Warehouse) -> DataStreamWriter:
    """Append lake files to the raw table as they land.

    File load history is shared with the bulk load, so the two jobs can be run alternately.
    """
    return foreach_batch(
        stream_landing_files(lake),
        warehouse.raw,
        lambda files: load_files(warehouse, lake, files),
    )


def restate_continuously(raw: DataFrame, fact: Table) -> DataStreamWriter:
    """Incrementally update the fact table to match a full rebuild from all raw rows so far."""
    return foreach_batch(raw, fact, lambda batch: restate_fact(fact, batch))


class PriceBoard:
    """Tracks each stock's latest close and percent change, storing only two prices per stock."""

    def __init__(self, spark: SparkSession, root: str):
        columns = (*PRICE_KEY, "close_price", *VERSION)
        state_schema = schemas.schema(
            **{name: schemas.VERSIONED_FACT[name].dataType for name in columns}
        )
        self._prices = Table(spark, root, "newest_prices", state_schema)

    def follow(self, raw: DataFrame) -> DataStreamWriter:
        """Update the latest prices from a stream of raw rows."""
        return foreach_batch(raw, self._prices, self._take_in)

    def read(self) -> DataFrame:
        """Return the latest close, previous close and percent change for each stock."""
        change_pct = percent_change(col("close_price"), col("prev_close_price"))
        return (
            with_previous_close(self._prices.read())
            .withColumn("prev_date", lag("price_date").over(symbol_window()))
            .withColumn("is_newest", lead("price_date").over(symbol_window()).isNull())
            .filter("is_newest")
            .select(
                *PRICE_KEY,
                "close_price",
                "ingested_at",
                "prev_date",
                "prev_close_price"
            )
            .withColumn("change_pct", change_pct)
        )

    def _take_in(self, raw: DataFrame) -> None:
        existing = self._prices.read()
        versions = existing.unionByName(
            get_equity_versions(raw).select(*existing.columns)
        )
        prices = latest_per_key(versions, PRICE_KEY, VERSION)
        self._prices.overwrite(
            top_n_per_key(prices, ["symbol"], [desc("price_date")], 2).drop("place")
        )
