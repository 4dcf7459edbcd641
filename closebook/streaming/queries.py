"""Streaming queries that run each job by replaying a folder of input tables.

The tables are written to a scratch directory in several batches, and the stream is stopped and
restarted between them. Each query returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from closebook import schemas
from closebook.ingest.lake import Lake
from closebook.plans.prices import select_published_columns
from closebook.session import create_scratch_dir, create_small_state_session
from closebook.sources.inputs import Inputs
from closebook.streaming import monitors, prices, stocks
from closebook.streaming.landing import Replay, run_replays
from closebook.warehouse.layout import Warehouse


def continuous_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load each lake file exactly once as it arrives and return the raw table."""
    root = create_scratch_dir(spark)
    lake_replay = Replay(
        Inputs(spark, input_dir).raw_prices, "ingested_at", root, "lake", ["run_date"]
    )
    warehouse = Warehouse(spark, root)
    run_replays(prices.load_continuously(lake_replay.landing, warehouse), lake_replay)
    return warehouse.raw.read().select(*schemas.RAW_PRICES.names)


def stream_payload_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest or quarantine each price payload as it arrives and return the lake's prices."""
    root = create_scratch_dir(spark)
    payload_replay = Replay(
        Inputs(spark, input_dir).price_payloads, "payload_id", root, "payloads"
    )
    lake = Lake(spark, root)
    run_replays(
        prices.ingest_continuously(payload_replay.stream(), lake), payload_replay
    )
    return lake.prices.read().drop("requested_symbol")


def stream_fact_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert streamed raw rows, including late and corrected ones, and return the fact table."""
    root = create_scratch_dir(spark)
    raw_replay = Replay(Inputs(spark, input_dir).raw_prices, "ingested_at", root, "raw")
    fact = Warehouse(spark, root).fact
    run_replays(prices.restate_continuously(raw_replay.stream(), fact), raw_replay)
    return select_published_columns(fact.read())


def stream_latest_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest close and daily change for each stock."""
    root = create_scratch_dir(spark)
    raw_replay = Replay(Inputs(spark, input_dir).raw_prices, "ingested_at", root, "raw")
    tracker = prices.PriceBoard(spark, root)
    run_replays(tracker.follow(raw_replay.stream()), raw_replay)
    return tracker.read()


def stream_stock_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the change feed of stocks added, changed or removed by each extract."""
    root = create_scratch_dir(spark)
    extract_replay = Replay(
        Inputs(spark, input_dir).stock_extracts, "snapshot_at", root, "extracts"
    )
    feed = stocks.StockChangeFeed(spark, root)
    run_replays(feed.follow(extract_replay.stream()), extract_replay)
    return feed.read()


def stream_fetch_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return throttling and failure metrics for price requests over sliding windows."""
    root = create_scratch_dir(spark)
    inputs = Inputs(create_small_state_session(spark), input_dir)
    payload_replay = Replay(inputs.price_payloads, "payload_id", root, "payloads")
    monitor = monitors.FetchHealth(spark, root)
    run_replays(monitor.follow(payload_replay.stream()), payload_replay)
    return monitor.read()


def stream_unanswered_symbols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the index members whose prices were not fetched within an hour of being listed."""
    root = create_scratch_dir(spark)
    inputs = Inputs(spark, input_dir)
    index_replay = Replay(inputs.index_payloads, "payload_id", root, "index_payloads")
    price_replay = Replay(inputs.price_payloads, "payload_id", root, "price_payloads")
    monitor = monitors.UnansweredListings(spark, root)
    run_replays(
        monitor.follow(index_replay.stream(), price_replay.stream()),
        index_replay,
        price_replay,
    )
    return monitor.read()


def stream_failure_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group warnings and errors in the fetcher's log into incidents and return them."""
    root = create_scratch_dir(spark)
    log_replay = Replay(Inputs(spark, input_dir).run_logs, "line_id", root, "logs")
    monitor = monitors.Incidents(spark, root)
    run_replays(monitor.follow(log_replay.stream()), log_replay)
    return monitor.read()
