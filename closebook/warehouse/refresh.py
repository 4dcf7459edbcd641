"""End-to-end refresh jobs: payloads to lake, raw table, fact, dimension, checks and history.

Each stage commits atomically and derives its pending work from the stored tables. The jobs are
idempotent: after a failure at any point, the same job can be rerun without losing or duplicating
data. A job reads only the raw and fact partitions that changed since the previous run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from closebook.functions.dates import weekdays_between, year_and_month
from closebook.ingest.job import IngestRun, ingest
from closebook.ingest.lake import Lake
from closebook.operators.merge import filter_after_high_water_mark
from closebook.plans.prices import PRICE_KEY, get_equity_versions
from closebook.session import run_concurrently
from closebook.sources.inputs import Payloads
from closebook.warehouse.fact import (
    extend_fact_run_by_run,
    get_latest_price_date,
    rebuild_fact,
    restate_fact,
)
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.loading import load_lake
from closebook.warehouse.models import rebuild_dimension
from closebook.warehouse.snapshots import Gate, apply_quality_gate
from closebook.warehouse.summary import IncrementalBatch

STAGES = ("ingest", "load", "models", "checks", "snapshot")


class IngestFailedError(RuntimeError):
    """The run date has no index members, so nothing was loaded, built or snapshotted."""

    def __init__(self, run: IngestRun, run_date: date, index_name: str | None):
        self.ingest = run
        self.stages = _get_stage_statuses(failed="ingest")
        index_label = "any index" if index_name is None else f"index {index_name}"
        super().__init__(f"the ingest of {run_date} found no member of {index_label}")


@dataclass(frozen=True)
class Report:
    """A refresh job's ingest run, load ID and final quality gate result."""

    warehouse: Warehouse
    run_dates: Sequence[date]
    ingest: IngestRun
    load_id: str
    gate: Gate

    @property
    def stages(self) -> dict[str, str]:
        """Each stage's status: 'success', 'failed', or 'skipped' after an upstream failure."""
        return _get_stage_statuses(failed=None if self.gate.passed else "checks")

    def left_out(self) -> DataFrame:
        """Return the key and ``run_date`` of the job's equity prices missing from the fact table.

        These rows arrived behind the high-water mark or were quarantined. Rerunning their run
        dates picks up the late-arriving ones.
        """
        raw = self.warehouse.raw
        fact = self.warehouse.fact
        loaded_df = get_equity_versions(raw.read(raw.folders_for(self.run_dates)))
        fact_df = fact.read_partitions_of(
            loaded_df.withColumns(year_and_month("price_date"))
        )
        keys_df = loaded_df.select(*PRICE_KEY, "run_date").distinct()
        return keys_df.join(fact_df, list(PRICE_KEY), "left_anti")


@dataclass(frozen=True)
class Refresher:
    """Ingests landed payloads for one or all indexes into a lake and loads them into a warehouse.

    The high-water mark is a single date for the whole market, and another index may have advanced
    it. A single-index job therefore restates the fact table with the rows it loaded, instead of
    appending only later dates.

    ``as_of`` timestamps the dimension, checks and snapshot, and defaults to the current time. With
    ``quarantine``, raw rows that fail a check are quarantined so they don't block the snapshot.
    """

    payloads: Payloads
    lake: Lake
    warehouse: Warehouse
    index_name: str | None = None
    quarantine: bool = False

    def refresh(self, run_date: date, as_of: datetime | None = None) -> Report:
        """Run the daily job. Raise ``IngestFailedError`` if the date has no index members."""
        run = ingest(self.lake, self.payloads, [run_date], self.index_name)
        if run.batches.isEmpty():
            raise IngestFailedError(run, run_date, self.index_name)
        return self._carry_on(run, [run_date], [as_of or datetime.now(UTC)])

    def backfill(
        self, start: date, end: date, as_of: Callable[[date], datetime] | None = None
    ) -> Report:
        """Backfill the weekdays in a range. Dates without rows add nothing and don't fail the job.

        The fact table, check results and history match those of daily jobs run at the time that
        ``as_of`` returns for each date, but each stage processes all dates in one batch.
        """
        run_dates = weekdays_between(start, end)
        now = datetime.now(UTC)
        run_times = [
            as_of(run_date) if as_of else now + timedelta(microseconds=step)
            for step, run_date in enumerate(run_dates or [end])
        ]
        run = ingest(self.lake, self.payloads, run_dates, self.index_name)
        return self._carry_on(run, run_dates, run_times)

    def rerun(self, start: date, end: date, as_of: datetime | None = None) -> Report:
        """Force re-ingestion of every landed date in a range and restate the fact table."""
        indexes_df = self.payloads.indexes.filter(
            col("run_date").between(str(start), str(end))
        )
        landed_dates = sorted(
            row.run_date for row in indexes_df.select("run_date").distinct().collect()
        )
        run = ingest(
            self.lake, self.payloads, landed_dates, self.index_name, force=True
        )
        return self._carry_on(
            run, landed_dates, [as_of or datetime.now(UTC)], restate=True
        )

    def _carry_on(
        self,
        run: IngestRun,
        run_dates: Sequence[date],
        run_times: Sequence[datetime],
        restate: bool = False,
    ) -> Report:
        """Run the post-ingest stages as one run per timestamp. A single run covers all dates."""
        warehouse = self.warehouse
        load_id = load_lake(warehouse, self.lake.prices, run_dates)
        batch = IncrementalBatch(
            warehouse, run_dates[: len(run_times)], self.quarantine
        )
        if restate or self.index_name is not None:
            update_fact = partial(self._restate_fact, batch, run_dates)
        else:
            update_fact = partial(self._extend_fact, batch, len(run_times))
        update_dimension = partial(
            rebuild_dimension, warehouse, batch.raw, run_times[-1]
        )
        run_concurrently(warehouse.spark, [update_fact, update_dimension])

        failures, summary_writes = batch.check(run_times[-1])
        stocks_df = warehouse.dimension.read().join(batch.first_steps(), "symbol")
        stocks_df = stocks_df.withColumn("since", lit(list(run_times))[col("step")])
        gate = apply_quality_gate(
            warehouse,
            dict(zip(run_times, failures, strict=True)),
            stocks_df,
            summary_writes,
        )
        return Report(warehouse, run_dates, run, load_id, gate)

    def _extend_fact(self, batch: IncrementalBatch, step_count: int) -> None:
        """Extend the fact table from the batch, or from all raw rows if it lags the summary."""
        fact = self.warehouse.fact
        summary_df = batch.usable(self.warehouse.newest_raw.read())
        raw_df = batch.raw
        if not filter_after_high_water_mark(
            get_equity_versions(summary_df), "price_date", get_latest_price_date(fact)
        ).isEmpty():
            raw_df = batch.usable(self.warehouse.raw_prices())
        extend_fact_run_by_run(fact, raw_df, batch.step, step_count)

    def _restate_fact(self, batch: IncrementalBatch, run_dates: Sequence[date]) -> None:
        """Apply every row ever loaded for these dates, in case an attempt failed after loading."""
        fact = self.warehouse.fact
        raw = self.warehouse.raw
        if fact.exists():
            restate_fact(fact, batch.usable(raw.read(raw.folders_for(run_dates))))
        else:
            rebuild_fact(fact, batch.usable(self.warehouse.raw_prices()))


def _get_stage_statuses(failed: str | None) -> dict[str, str]:
    statuses, status = {}, "success"
    for stage in STAGES:
        statuses[stage] = "failed" if stage == failed else status
        status = "skipped" if stage == failed else status
    return statuses
