"""Streaming monitors for the fetcher: request failures, unfetched members and log incidents.

Payloads and log lines can arrive days late and must still count, which rules out watermarks. State
that grows with traffic is therefore kept in tables partitioned by day, and each micro-batch reads
only the affected partitions. Only the window totals, a few hundred a day, use Spark's state store.
"""

from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    stack,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from closebook.functions.dates import time_slot, utc_date
from closebook.ingest.indexes import extract_member_symbols
from closebook.operators.joins import skew_join
from closebook.operators.merge import upsert_latest
from closebook.quality.logs import parse_log_events
from closebook.schemas import BINARY, BOOLEAN, DATE, LONG, STRING, TIMESTAMP, schema
from closebook.session import checkpoint_rows
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write
from closebook.streaming.sinks import foreach_batch, publish_each_batch


class FetchHealth:
    """Counts price requests and failures in 15-minute windows that slide every 5 minutes."""

    _TOTALS = schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        requests=LONG,
        throttled=LONG,
        timeouts=LONG,
        other_errors=LONG,
        day=DATE,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._totals = Table(spark, root, "fetch_health", self._TOTALS, ["day"])

    def follow(self, payloads: DataFrame) -> DataStreamWriter:
        """Update the totals from a price payload stream. Prefer a session tuned for small state."""
        status = col("http_status")
        throttled_status = HTTPStatus.TOO_MANY_REQUESTS.value
        counts = {
            "requests": F.count("*"),
            "throttled": count_if(status == throttled_status),
            "timeouts": count_if(status.isNull()),
            "other_errors": count_if(
                ~status.isin(HTTPStatus.OK.value, throttled_status)
            ),
        }
        totals = (
            payloads.groupBy(window("fetched_at", "15 minutes", "5 minutes"))
            .agg(*(count.alias(name) for name, count in counts.items()))
            .selectExpr(
                "window.start AS window_start", "window.end AS window_end", *counts
            )
            .withColumn("day", utc_date("window_start"))
        )
        return foreach_batch(totals, self._totals, self._store).outputMode("update")

    def read(self) -> DataFrame:
        """Return the counts and failure rate for each window with at least one request."""
        failures = col("throttled") + col("timeouts") + col("other_errors")
        totals = self._totals.read().drop("day")
        return totals.withColumn("failure_rate", failures / col("requests"))

    def _store(self, updates: DataFrame) -> None:
        upsert_latest(
            self._totals, checkpoint_rows(updates), ["window_start"], ["requests"]
        )


class UnansweredListings:
    """Flags index members with no successful price request within an hour of being listed.

    An alert is stored immediately for any listing without a successful response, and withdrawn if
    a response fetched within the deadline arrives later.
    """

    DEADLINE = timedelta(hours=1)

    _LISTING = schema(
        payload_id=LONG,
        symbol=STRING,
        run_date=DATE,
        index_name=STRING,
        listed_at=TIMESTAMP,
    )
    _ANSWERS = schema(
        run_date=DATE, symbol=STRING, slot=LONG, first=TIMESTAMP, last=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, root: str):
        alerts_schema = schema(self._LISTING, withdrawn=BOOLEAN)
        self._alerts = Table(
            spark, root, "unanswered_listings", alerts_schema, ["run_date"]
        )
        self._answers = Table(spark, root, "answer_times", self._ANSWERS, ["run_date"])

    def follow(
        self, index_payloads: DataFrame, price_payloads: DataFrame
    ) -> DataStreamWriter:
        """Update the alerts from the index and price payload streams."""
        symbols = array_distinct(array_compact(extract_member_symbols(col("body"))))
        listings = index_payloads.select(
            "payload_id",
            "index_name",
            "run_date",
            "fetched_at",
            explode(symbols).alias("symbol"),
        )
        responses = price_payloads.filter(
            col("http_status") == HTTPStatus.OK.value
        ).select("run_date", "fetched_at", col("requested_symbol").alias("symbol"))
        events = listings.unionByName(responses, allowMissingColumns=True)
        return publish_each_batch(events, self._alerts, self._writes_for)

    def read(self, overdue_at: datetime | None = None) -> DataFrame:
        """Return unfetched listings, optionally only those past the deadline at ``overdue_at``."""
        alerts = self._alerts.read().filter("NOT withdrawn").drop("withdrawn")
        if overdue_at is None:
            return alerts
        return alerts.filter(col("listed_at") < overdue_at - self.DEADLINE)

    def _writes_for(self, events: DataFrame) -> list[Write]:
        events = checkpoint_rows(events)
        is_listing = isnotnull("payload_id")
        fetch_times = (
            self._answers.read_partitions_of(events)
            .unionByName(self._as_answer_times(events.filter(~is_listing)))
            .groupBy("run_date", "symbol", "slot")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        listings = events.filter(is_listing).withColumnRenamed(
            "fetched_at", "listed_at"
        )
        listed_at = col("listed_at")
        is_fetched = (col("last") >= listed_at) | (
            col("first") <= listed_at + self.DEADLINE
        )
        is_fetched = is_fetched.eqNullSafe(True)
        candidates = (
            self._alerts.read_partitions_of(events)
            .unionByName(listings, allowMissingColumns=True)
            .withColumn("slot", time_slot(listed_at, self.DEADLINE))
        )
        alerts = (
            skew_join(candidates, fetch_times, ["run_date", "symbol", "slot"], "left")
            .filter(isnotnull("withdrawn") | ~is_fetched)
            .select(*self._LISTING.names, is_fetched.alias("withdrawn"))
        )
        return [
            Write(self._answers, WriteMode.OVERWRITE_PARTITIONS, fetch_times),
            Write(self._alerts, WriteMode.OVERWRITE_PARTITIONS, alerts),
        ]

    def _as_answer_times(self, responses: DataFrame) -> DataFrame:
        """Emit each fetch time as ``last`` for its hourly slot and ``first`` for the previous one.

        A listing is fetched on time if and only if its hour's last fetch is not before it, or the
        next hour's first fetch meets the deadline. After aggregation, each listing therefore joins
        to at most one row, however often its symbol is listed and fetched.
        """
        slot = time_slot("fetched_at", self.DEADLINE)
        ts = col("fetched_at")
        null = lit(None)
        stacked = stack(lit(2), slot, null, ts, slot - 1, ts, null)
        return responses.select(
            "run_date", "symbol", stacked.alias("slot", "first", "last")
        )


class Incidents:
    """Sessionizes each logger's warnings and errors into incidents, using a five-minute gap.

    Lines are pre-aggregated into time slots as long as the gap, so a slot never spans two
    incidents. Incidents are derived from these slots, at most 288 per logger per day, which bounds
    the cost of a noisy logger.
    """

    GAP = timedelta(minutes=5)

    _SEEN = schema(digest=BINARY, day=DATE)
    _SLOTS = schema(
        logger=STRING,
        slot=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        warnings=LONG,
        errors=LONG,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._slots = Table(spark, root, "trouble_slots", self._SLOTS)
        self._seen = Table(spark, root, "trouble_lines_seen", self._SEEN, ["day"])

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        """Ingest a stream of log lines, deduplicating by line text across batches."""
        events = (
            parse_log_events(lines)
            .filter(col("level").isin("WARNING", "ERROR") & isnotnull("logger"))
            .select("digest", "logger", "level", "ts", utc_date("ts").alias("day"))
        )
        return publish_each_batch(events, self._slots, self._writes_for)

    def read(self) -> DataFrame:
        """Return one row per incident. A late-arriving line can merge two earlier incidents."""
        logger_window = Window.partitionBy("logger").orderBy("slot")
        exceeds_gap = col("first_at") > lag("last_at").over(logger_window) + self.GAP
        sessionized = (
            self._summed(self._slots.read(), "slot")
            .withColumn("after_lull", exceeds_gap)
            .withColumn("incident", count_if("after_lull").over(logger_window))
        )
        return self._summed(sessionized, "incident").drop("incident")

    def _writes_for(self, events: DataFrame) -> list[Write]:
        events = checkpoint_rows(events.distinct())
        new_events = events.join(
            self._seen.read_partitions_of(events), "digest", "left_anti"
        )
        intervals = new_events.select(
            "logger",
            time_slot("ts", self.GAP).alias("slot"),
            col("ts").alias("first_at"),
            col("ts").alias("last_at"),
            (col("level") == "WARNING").cast("long").alias("warnings"),
            (col("level") == "ERROR").cast("long").alias("errors"),
        )
        return [
            Write(self._seen, WriteMode.APPEND, new_events.select("digest", "day")),
            Write(self._slots, WriteMode.APPEND, self._summed(intervals, "slot")),
        ]

    @staticmethod
    def _summed(intervals: DataFrame, group_key: str) -> DataFrame:
        return intervals.groupBy("logger", group_key).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("warnings").alias("warnings"),
            F.sum("errors").alias("errors"),
        )
