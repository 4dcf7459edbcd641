"""SCD2 stock snapshots, and the quality gate that decides whether a snapshot is taken."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from closebook.plans.stocks import deduplicate_extracts
from closebook.quality.suite import DECLARED_CHECKS, FailureCounts, check_layers
from closebook.sources.literals import create_local_df
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Write, write_atomically
from closebook.warehouse.histories import Scd2History
from closebook.warehouse.layout import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Gate:
    """The result of each declared check, and whether all of them passed."""

    results: DataFrame
    passed: bool


def snapshot_extracts(history: Scd2History, extracts_df: DataFrame) -> None:
    """Deduplicate the stock extracts and merge them into an SCD2 history."""
    history.merge(deduplicate_extracts(extracts_df), extracts_df)


def snapshot_if_checks_pass(
    warehouse: Warehouse, raw_df: DataFrame, as_of: datetime
) -> Gate:
    """Validate all of ``raw_df`` and the stored models, and snapshot the dimension if they pass."""
    dimension_df = warehouse.dimension.read()
    failures = check_layers(raw_df, warehouse.fact.read(), dimension_df)
    return apply_quality_gate(
        warehouse, {as_of: failures}, dimension_df.withColumn("since", lit(as_of))
    )


def apply_quality_gate(
    warehouse: Warehouse,
    failures_by_run: Mapping[datetime, FailureCounts],
    stocks_df: DataFrame,
    extra_writes: Sequence[Write] = (),
) -> Gate:
    """Record each run's check results, and take a snapshot for each run that passed all checks.

    ``stocks_df`` is the dimension, with a ``since`` column for when each stock entered it. A failed
    check triggers no rollback. It only keeps suspect data out of the history, the one table that
    cannot be rebuilt. All writes, including ``extra_writes``, are committed atomically. Returns
    the gate result of the latest run.
    """
    spark = warehouse.spark
    results_table = warehouse.check_results
    latest_run_time = max(failures_by_run)
    result_rows = (
        (
            *check_key,
            failures[check_key],
            "fail" if failures[check_key] else "pass",
            run_time,
        )
        for run_time, failures in failures_by_run.items()
        for check_key in DECLARED_CHECKS
    )
    results_df = create_local_df(spark, results_table.schema, result_rows)
    # A repeated backfill sees rows from later dates, so preserve the results of its earlier runs.
    existing_df = results_table.read().filter(col("checked_at") != latest_run_time)
    merged_df = existing_df.unionByName(
        results_df.join(existing_df, "checked_at", "left_anti")
    )
    writes = [
        *extra_writes,
        Write(results_table, WriteMode.OVERWRITE, merged_df.coalesce(1)),
    ]

    passed_times = [
        run_time
        for run_time, failures in failures_by_run.items()
        if not failures.total()
    ]
    _log.info(
        "the checks passed in %d of %d runs", len(passed_times), len(failures_by_run)
    )
    if passed_times:
        snapshots_df = stocks_df.withColumn("snapshot_at", explode(lit(passed_times)))
        times_df = create_local_df(
            spark, warehouse.history.times.schema, zip(passed_times)
        )
        writes += warehouse.history.writes_for(
            snapshots_df.filter("snapshot_at >= since"), times_df
        )
    write_atomically(writes)
    return Gate(
        results_df.filter(col("checked_at") == latest_run_time).drop("checked_at"),
        latest_run_time in passed_times,
    )
