"""Tracking of ingestion progress and pending work per run date and symbol."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
)

from closebook.functions.dates import SCHEDULE_START, is_weekday, request_window
from closebook.functions.keys import batch_location
from closebook.operators.dedup import latest_per_key
from closebook.operators.joins import broadcast_daily_table

DONE = "done"
LEDGER_KEY = ["run_date", "symbol"]
LAKE_PREFIX = "raw/prices"


def get_ledger_state(entries: DataFrame) -> DataFrame:
    """Return the latest entry per run date and symbol. ``is_done`` requires exactly 'done'."""
    return latest_per_key(entries, LEDGER_KEY, ["seq"]).select(
        *LEDGER_KEY,
        "seq",
        "status",
        "lake_path",
        col("status").eqNullSafe(DONE).alias("is_done")
    )


def get_due_batches(members: DataFrame) -> DataFrame:
    """Return one batch per run date and symbol, deduplicated across indexes."""
    return members.select(*LEDGER_KEY).distinct()


def build_fetch_requests(
    batches: DataFrame, lake_prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Add the request date range and the landing path to each batch."""
    location = batch_location(lake_prefix, col("run_date"), col("symbol"))
    return batches.withColumns({**request_window("run_date"), "lake_path": location})


def get_pending_requests(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Return fetch requests for members that are not yet done for their run date."""
    done = get_ledger_state(entries).filter("is_done")
    return build_fetch_requests(
        get_due_batches(members).join(done, LEDGER_KEY, "left_anti")
    )


def find_missed_runs(
    entries: DataFrame, schedule_start: date = SCHEDULE_START
) -> DataFrame:
    """Find weekdays with no completed run between each symbol's first and last ledger entry."""
    expected_runs = (
        entries.groupBy("symbol")
        .agg(
            greatest(F.min("run_date"), lit(schedule_start)).alias("first"),
            F.max("run_date").alias("last"),
        )
        .filter(col("first") <= col("last"))
        .select("symbol", explode(sequence("first", "last")).alias("run_date"))
        .filter(is_weekday("run_date"))
    )
    executed_runs = entries.select("run_date", lit(True).alias("was_held")).distinct()
    return (
        expected_runs.join(get_ledger_state(entries), LEDGER_KEY, "left")
        .filter(~col("is_done").eqNullSafe(True))
        .join(broadcast_daily_table(executed_runs), "run_date", "left")
        .select(
            "symbol",
            "run_date",
            isnotnull("seq").alias("attempted"),
            col("status").alias("last_status"),
            isnull("was_held").alias("whole_run_missing"),
        )
    )
