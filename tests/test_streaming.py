"""Streaming tests for out-of-order input and failures after a micro-batch has been written."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from closebook import schemas
from closebook.ingest.job import ingest
from closebook.ingest.lake import Lake
from closebook.plans.prices import select_published_columns
from closebook.sources.inputs import Inputs
from closebook.sources.tables import Table
from closebook.streaming.landing import Replay, read_landing_stream
from closebook.streaming.monitors import FetchHealth, Incidents, UnansweredListings
from closebook.streaming.prices import (
    PriceBoard,
    ingest_continuously,
    load_continuously,
    restate_continuously,
)
from closebook.streaming.sinks import process_available
from closebook.streaming.stocks import StockChangeFeed
from closebook.warehouse.layout import Warehouse
from tests.building import (
    at,
    day,
    make_df,
    make_index_payload,
    make_payloads,
    make_price_payload,
)
from tests.comparing import assert_results_equal, run_sql_spec, to_sorted_tuples
from tests.small_feed import FRIDAY, INDEX_PAYLOADS, MONDAY, PRICE_PAYLOADS
from tests.stopping import fail_after_moves


@pytest.fixture
def root(tmp_path: Path) -> str:
    return str(tmp_path)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


def create_out_of_order_replay(df, root, name="landing"):
    """Create a replay whose arrival order is independent of event time."""
    return Replay(df.withColumn("arrival", F.hash(*df.columns)), "arrival", root, name)


def replay_with_redelivery(writer, *replays):
    """Run the replays, failing the second micro-batch between write and commit so Spark redelivers it."""
    for batch_index in range(replays[0].deliveries):
        for replay in replays:
            replay.deliver(batch_index)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="Stop"), fail_after_moves(
                1
            ):
                process_available(writer)
        process_available(writer)
    process_available(writer)


def test_payloads_are_stored_or_quarantined_exactly_once(spark, inputs, root):
    replay = create_out_of_order_replay(inputs.price_payloads, root)
    lake = Lake(spark, root)
    replay_with_redelivery(ingest_continuously(replay.stream(), lake), replay)
    stored_df = lake.prices.read().drop("requested_symbol")
    assert_results_equal(
        stored_df, run_sql_spec("stream_payload_ingest", inputs.folder)
    )
    validation_results = run_sql_spec("enforce_raw_schema", inputs.folder).to_pylist()
    failed_ids = [
        (r["payload_id"],)
        for r in validation_results
        if r["outcome"] in ("unreadable", "rejected")
    ]
    assert to_sorted_tuples(
        lake.quarantine.read().filter("reason <> ''"), "payload_id"
    ) == sorted(failed_ids)


def test_streaming_load_started_on_empty_lake_picks_up_later_ingests(spark, root):
    lake = Lake(spark, f"{root}/lake")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    query = load_continuously(lake.prices, warehouse).start()
    try:
        for run_date in (FRIDAY, MONDAY):
            ingest(
                lake,
                make_payloads(spark, INDEX_PAYLOADS, PRICE_PAYLOADS),
                [day(run_date)],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    process_available(load_continuously(lake.prices, warehouse))
    loaded_df = warehouse.raw.read().drop("load_id")
    expected_df = lake.prices.read().withColumn(
        "folder_symbol", lit(None).cast("string")
    )
    assert loaded_df.count() == 5
    assert_results_equal(loaded_df, expected_df.select(*loaded_df.columns))


def test_streamed_fact_table_matches_full_build(spark, inputs, root):
    replay = create_out_of_order_replay(inputs.raw_prices, root)
    fact = Warehouse(spark, root).fact
    replay_with_redelivery(restate_continuously(replay.stream(), fact), replay)
    assert_results_equal(
        select_published_columns(fact.read()),
        run_sql_spec("fact_daily_prices", inputs.folder),
    )


@pytest.mark.parametrize(
    ("job_class", "tables", "statement"),
    [
        (PriceBoard, ["raw_prices"], "stream_latest_prices"),
        (FetchHealth, ["price_payloads"], "stream_fetch_health"),
        (Incidents, ["run_logs"], "stream_failure_bursts"),
        (
            UnansweredListings,
            ["index_payloads", "price_payloads"],
            "stream_unanswered_symbols",
        ),
    ],
)
def test_results_are_unaffected_by_arrival_order_and_redelivery(
    spark, inputs, root, job_class, tables, statement
):
    replays = [
        create_out_of_order_replay(getattr(inputs, table), root, table)
        for table in tables
    ]
    job = job_class(spark, root)
    replay_with_redelivery(
        job.follow(*(replay.stream() for replay in replays)), *replays
    )
    assert_results_equal(job.read(), run_sql_spec(statement, inputs.folder))


def test_each_stock_change_is_emitted_exactly_once(spark, inputs, root):
    replay = Replay(
        inputs.stock_extracts, "snapshot_at", root, "extracts", deliveries=7
    )
    feed = StockChangeFeed(spark, root)
    replay_with_redelivery(feed.follow(replay.stream()), replay)
    assert_results_equal(
        feed.read(), run_sql_spec("stream_stock_changes", inputs.folder)
    )


def test_late_log_line_merges_two_incidents(spark, root):
    landing = Table(spark, root, "logs", schemas.RUN_LOGS)
    monitor = Incidents(spark, root)

    def process_error_logs(*times):
        # Synthetic log lines.
        lines = [
            {"ts": f"2024-03-11T{time}Z", "level": "ERROR", "logger": "a"}
            for time in times
        ]
        landing.append(
            make_df(
                spark,
                landing.schema,
                [{"log_line": json.dumps(line)} for line in lines],
            )
        )
        process_available(monitor.follow(read_landing_stream(landing)))
        return to_sorted_tuples(monitor.read(), "errors")

    assert process_error_logs("10:01:00", "10:11:00") == [(1,), (1,)]
    assert process_error_logs("10:06:00", "10:11:00") == [(3,)]


def test_late_arriving_response_clears_alert_if_fetched_by_deadline(spark, root):
    indexes = Table(spark, root, "indexes", schemas.INDEX_PAYLOADS)
    prices = Table(spark, root, "prices", schemas.PRICE_PAYLOADS)
    monitor = UnansweredListings(spark, root)
    deadline = at("2024-04-01T14:30")
    writer = monitor.follow(read_landing_stream(indexes), read_landing_stream(prices))
    after_deadline = deadline + timedelta(microseconds=1)

    indexes.append(
        make_df(
            spark,
            indexes.schema,
            [make_index_payload(1, "2024-04-01", "MAIN", ["A", "B"])],
        )
    )
    process_available(writer)
    assert monitor.read(overdue_at=deadline).isEmpty()
    assert to_sorted_tuples(monitor.read(overdue_at=after_deadline), "symbol") == [
        ("A",),
        ("B",),
    ]

    responses = [
        make_price_payload(1, "2024-04-01", "A", None, fetched_at=deadline),
        make_price_payload(2, "2024-04-01", "B", None, fetched_at=after_deadline),
    ]
    prices.append(make_df(spark, prices.schema, responses))
    process_available(writer)
    assert to_sorted_tuples(monitor.read(), "symbol") == [("B",)]
