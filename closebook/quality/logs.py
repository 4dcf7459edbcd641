"""Parse the fetcher's structured log into typed events and per-run reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from closebook.functions.dates import seconds_between
from closebook.functions.parsing import json_integer, parse_instant, parse_object

_LOG_LINE_SCHEMA = (
    "ts: string, level: string, logger: string, run_id: string, "
    "symbol: string, status: string, rows_written: variant"
)


def parse_log_events(log_lines: DataFrame) -> DataFrame:
    """Parse log lines into columns, keeping only JSON objects with a valid timestamp.

    ``digest`` replaces the line's text as the deduplication key, to avoid shuffling long traces.
    """
    fields = inline(array(parse_object(col("log_line"), _LOG_LINE_SCHEMA)))
    return (
        log_lines.select(
            "line_id", unhex(sha2("log_line", 256)).alias("digest"), fields
        )
        .withColumns(
            {
                "ts": parse_instant(col("ts")),
                "rows_written": json_integer(col("rows_written")),
            }
        )
        .filter(isnotnull("ts"))
    )


def build_run_reports(log_lines: DataFrame) -> DataFrame:
    """Summarize each run's duration, stored batches and last status. Duplicate lines count once."""
    stored_rows = when(isnotnull("symbol"), col("rows_written")).alias("stored_rows")
    events = (
        parse_log_events(log_lines)
        .filter(isnotnull("run_id"))
        .groupBy("digest", "run_id", "ts", "status", stored_rows)
        .agg(F.min("line_id").alias("line_id"))
    )
    last_status = max_by("status", when(isnotnull("status"), struct("ts", "line_id")))
    return events.groupBy("run_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        seconds_between(F.min("ts"), F.max("ts")).alias("duration_seconds"),
        count("stored_rows").alias("batches"),
        coalesce(F.sum("stored_rows"), lit(0)).alias("rows_written"),
        coalesce(last_status, lit("unfinished")).alias("status"),
    )
