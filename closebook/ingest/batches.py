"""Per-symbol batch validation and per-run totals. This module performs no writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from closebook import schemas
from closebook.ingest.indexes import RUN_KEY
from closebook.ingest.ledger import LEDGER_KEY, get_due_batches
from closebook.ingest.verdicts import (
    ACCEPTED,
    BATCH_KEY,
    FAILURES,
    MISSING,
    validate_payloads,
)
from closebook.operators.dedup import latest_per_key
from closebook.operators.joins import skew_join

SKIPPED = "skipped"

RUN_TOTALS_SCHEMA = schemas.schema(
    run_date=schemas.DATE,
    index_name=schemas.STRING,
    symbols_total=schemas.LONG,
    symbols_skipped=schemas.LONG,
    symbols_failed=schemas.LONG,
    rows_read=schemas.LONG,
    rows_written=schemas.LONG,
    status=schemas.STRING,
)


def with_latest_payload(batches: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Left join each run date and symbol to its latest payload, with nulls if none has landed."""
    latest = latest_per_key(price_payloads, BATCH_KEY, ["payload_id"])
    requests = batches.withColumnRenamed("symbol", "requested_symbol")
    return requests.join(latest, list(BATCH_KEY), "left")


def validate_batches(
    members: DataFrame, price_payloads: DataFrame, state: DataFrame, force: bool = False
) -> DataFrame:
    """Return each due batch's validation result and the ``seq`` of its latest ledger entry.

    In addition to the payload outcomes, a batch is 'missing' if no payload has landed, or
    'skipped' if it is already done and ``force`` is not set. Skipped batches are not parsed.
    """
    should_skip = col("is_done").eqNullSafe(True) & lit(not force)
    due = get_due_batches(members).join(
        state.select(*LEDGER_KEY, "seq", "is_done"), LEDGER_KEY, "left"
    )
    fetched = with_latest_payload(due, price_payloads)
    validated = validate_payloads(
        fetched.withColumn("body", when(~should_skip, col("body")))
    )
    outcome_override = when(should_skip, SKIPPED).when(isnull("payload_id"), MISSING)
    return validated.withColumn("outcome", coalesce(outcome_override, "outcome")).drop(
        "is_done"
    )


def compute_run_totals(
    runs: DataFrame, members: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute totals independently for each run date and index in ``runs``.

    A duplicate symbol within an index counts as skipped if its first occurrence was written, and
    as a retry otherwise. The status is 'failed' for a run with no members and 'partial' for a run
    with any failed symbol.
    """
    occurrences = col("count")
    outcome = col("outcome")
    attempts = (
        when(outcome == SKIPPED, 0).when(outcome == ACCEPTED, 1).otherwise(occurrences)
    )
    metrics: dict[str, Column] = {
        "symbols_total": occurrences,
        "symbols_skipped": occurrences - attempts,
        "symbols_failed": when(outcome.isin(*FAILURES), attempts).otherwise(0),
        "rows_read": attempts * col("rows_read"),
        "rows_written": col("rows_kept"),
    }
    symbol_counts = members.groupBy(
        *RUN_KEY, col("symbol").alias("requested_symbol")
    ).count()
    totals = (
        skew_join(symbol_counts, batches, BATCH_KEY)
        .groupBy(*RUN_KEY)
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    status = (
        when(col("symbols_total") == 0, "failed")
        .when(col("symbols_failed") > 0, "partial")
        .otherwise("success")
    )
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .join(totals, list(RUN_KEY), "left")
        .fillna(0, list(metrics))
        .withColumn("status", status)
    )
