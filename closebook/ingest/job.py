"""Ingest job that processes all selected runs together and isolates failures per symbol."""

import time
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from closebook import schemas
from closebook.functions.dates import on_run_dates
from closebook.ingest.batches import validate_batches, compute_run_totals
from closebook.ingest.indexes import RUN_KEY, extract_constituents
from closebook.ingest.lake import Lake
from closebook.ingest.ledger import DONE
from closebook.ingest.verdicts import ACCEPTED
from closebook.session import checkpoint_rows, run_concurrently
from closebook.sources.inputs import Payloads
from closebook.sources.literals import create_local_df


class IngestRun:
    """A single ingest invocation. The constructor validates all batches; the methods write them.

    ``batches`` holds the validation result for each run date and symbol. It is checkpointed up
    front so that payloads are parsed once and the run's own ledger updates cannot change it.
    """

    def __init__(
        self,
        lake: Lake,
        payloads: Payloads,
        run_dates: Sequence[date] | None = None,
        index_name: str | None = None,
        force: bool = False,
    ):
        self.ingest_id = str(uuid.uuid4())
        self._started = time.monotonic()
        self._lake = lake
        self._has_written = False

        index_filter = (
            lit(True) if index_name is None else col("index_name") == index_name
        )
        indexes = payloads.indexes.filter(on_run_dates(run_dates) & index_filter)
        prices = payloads.prices.filter(on_run_dates(run_dates))
        self._runs = _get_expected_runs(indexes, run_dates, index_name)
        self._members = checkpoint_rows(extract_constituents(indexes))
        self.batches = checkpoint_rows(
            validate_batches(self._members, prices, lake.progress(run_dates), force)
        )

    def write_rows(self) -> None:
        """Write the accepted batches. Idempotent: a repeated call overwrites the same batches."""
        self._lake.store_batches(self.batches)
        self._has_written = True

    def record_outcome(self) -> None:
        """Mark written batches as done, quarantine failed ones and append the run summaries."""
        if not self._has_written:
            raise RuntimeError("a batch must be stored before it is marked done")
        run_concurrently(
            self.batches.sparkSession,
            [
                lambda: self._lake.record_progress(self._done_marks()),
                lambda: self._lake.record_failures(self.batches),
                lambda: self._lake.run_summaries.append(self.summary()),
            ],
        )

    def summary(self) -> DataFrame:
        """Return totals and status per run date and index, with the ingest ID and elapsed time."""
        return compute_run_totals(self._runs, self._members, self.batches).withColumns(
            {
                "rows_written": col("rows_written") * int(self._has_written),
                "ingest_id": lit(self.ingest_id),
                "duration_seconds": lit(time.monotonic() - self._started),
            }
        )

    def _done_marks(self) -> DataFrame:
        return self.batches.filter(col("outcome") == ACCEPTED).select(
            (coalesce("seq", lit(0)) + 1).alias("seq"),
            "run_date",
            col("requested_symbol").alias("symbol"),
            lit(DONE).alias("status"),
            self._lake.batch_folder(),
        )


def ingest(
    lake: Lake,
    payloads: Payloads,
    run_dates: Sequence[date] | None = None,
    index_name: str | None = None,
    *,
    force: bool = False,
    dry_run: bool = False,
) -> IngestRun:
    """Ingest member prices for the given index and run dates, defaulting to all that have landed.

    Completed batches are skipped unless ``force`` is set, so calling this again resumes an
    interrupted run. A dry run validates and counts every batch but writes nothing to the lake.
    """
    if dry_run:
        return IngestRun(lake, payloads, run_dates, index_name, force)
    lake.ledger.recover()
    run = IngestRun(lake, payloads, run_dates, index_name, force)
    run.write_rows()
    run.record_outcome()
    return run


def _get_expected_runs(
    indexes: DataFrame, run_dates: Sequence[date] | None, index_name: str | None
) -> DataFrame:
    """Return the landed runs, plus a placeholder for each requested date with no index payload."""
    landed = indexes.select(*RUN_KEY)
    if run_dates is None:
        return landed
    requested = create_local_df(
        indexes.sparkSession,
        schemas.schema(run_date=schemas.DATE, index_name=schemas.STRING),
        [(run_date, index_name) for run_date in run_dates],
    )
    landed_dates = landed.select("run_date").distinct()
    return landed.unionByName(requested.join(landed_dates, "run_date", "left_anti"))
