"""SCD Type 2 tables whose update cost scales with the current rows, not the full history."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros
from pyspark.sql.types import StructType

from closebook.operators.history import Scd2Spec
from closebook.schemas import TIMESTAMP, schema
from closebook.session import checkpoint_rows
from closebook.sources.literals import create_local_df
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write, write_atomically

_EPOCH = datetime.fromtimestamp(0, UTC)

_log = logging.getLogger(__name__)


class LateSnapshotError(ValueError):
    """Raised when an unapplied snapshot is older than one that was already applied."""


class Scd2History:
    """An SCD Type 2 history stored in three tables.

    A merge normally overwrites ``<name>_open`` and appends to ``<name>_closed`` and
    ``<name>_times``. ``as_rows`` maps the versions produced by ``spec`` to the stored ``columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        spec: Scd2Spec,
        columns: StructType,
        as_rows: Callable[[DataFrame], DataFrame] = lambda versions: versions,
    ):
        self._name = name
        self._tracking = spec
        self._as_rows = as_rows
        self.open = Table(spark, root, f"{name}_open", columns)
        self.closed = Table(spark, root, f"{name}_closed", columns)
        self.times = Table(spark, root, f"{name}_times", schema(**{spec.at: TIMESTAMP}))

    def exists(self) -> bool:
        """Return whether any snapshot has been applied."""
        return self.times.exists()

    def read(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self.closed.read().unionByName(self.open.read())

    def merge(self, snapshots: DataFrame, snapshot_times: DataFrame) -> None:
        """Apply full snapshots, oldest first. ``snapshot_times`` lists them, including empty ones.

        A snapshot whose timestamp was already applied is skipped. A late snapshot affects later
        versions: the history is rebuilt if the input also includes every applied snapshot.
        Otherwise ``LateSnapshotError`` is raised and nothing is written.
        """
        self.times.recover()
        if writes := self.writes_for(snapshots, snapshot_times):
            write_atomically(writes)

    def writes_for(
        self, snapshots: DataFrame, snapshot_times: DataFrame
    ) -> list[Write]:
        """Build the writes for ``merge``. Snapshots with no changes only add their timestamps."""
        applied_times, input_times = self._applied_and_offered(snapshot_times)
        new_times = sorted(input_times - applied_times)
        if not new_times:
            _log.info("%s already covers every snapshot offered", self._name)
            return []
        new_times_df = create_local_df(
            self.times.spark, self.times.schema, zip(new_times)
        ).coalesce(1)
        writes = [Write(self.times, WriteMode.APPEND, new_times_df)]

        if not applied_times or new_times[0] < max(applied_times):
            if not applied_times <= input_times:
                raise LateSnapshotError(
                    f"{self._name} is at {max(applied_times)} but never had the snapshot of {new_times[0]}; "
                    "offer it with all the others to rebuild the history"
                )
            versions = self._tracking.versions(snapshots, snapshot_times).drop(
                "observations"
            )
            return writes + self._version_writes(
                checkpoint_rows(versions), WriteMode.OVERWRITE
            )

        new_snapshots = snapshots.filter(col(self._tracking.at) >= new_times[0])
        versions = checkpoint_rows(
            self._tracking.advance(self.open.read(), new_snapshots, new_times_df)
        )
        if versions.filter(
            coalesce("valid_to", "valid_from") >= new_times[0]
        ).isEmpty():
            return writes
        return writes + self._version_writes(versions, WriteMode.APPEND)

    def _version_writes(
        self, versions: DataFrame, closed_mode: WriteMode
    ) -> list[Write]:
        rows = self._as_rows(versions)
        is_open = isnull("valid_to")
        return [
            Write(self.open, WriteMode.OVERWRITE, rows.filter(is_open)),
            Write(self.closed, closed_mode, rows.filter(~is_open)),
        ]

    def _applied_and_offered(
        self, snapshot_times: DataFrame
    ) -> tuple[set[datetime], set[datetime]]:
        """Collect the applied and input timestamps. Both sets are small: one per run or extract."""
        micros = unix_micros(self._tracking.at)
        tagged_times = (
            self.times.read()
            .select(micros, lit(0))
            .union(snapshot_times.select(micros, lit(1)))
        )
        times_by_source: tuple[set[datetime], set[datetime]] = (set(), set())
        for epoch_micros, source_index in tagged_times.distinct().collect():
            times_by_source[source_index].add(
                _EPOCH + timedelta(microseconds=epoch_micros)
            )
        return times_by_source
