"""Incremental state that lets the daily job read only the partitions that changed.

From previously processed raw rows, a run needs each symbol's latest price and each check's failure
count. Latest prices are stored as raw rows and read in place of the raw table. Failure counts are
stored per raw and fact partition with the partition's version, and recomputed when it changes.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lit, when

from closebook import schemas
from closebook.functions.dates import utc_date
from closebook.operators.checks import count_failures, fails_any_check, union_all
from closebook.operators.dedup import top_n_per_key
from closebook.plans.increments import run_index_expr
from closebook.plans.prices import (
    EQUITY_SERIES,
    has_required_fields,
    staged_column_expr,
    stage_price_versions,
)
from closebook.quality.suite import (
    DIMENSION_CHECKS,
    FACT_CHECKS,
    FailureCounts,
    get_raw_row_checks,
    get_invalid_rows,
    get_valid_rows,
)
from closebook.sources.files import get_partition_versions
from closebook.sources.literals import create_local_df, create_empty_df
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Write, write_atomically
from closebook.warehouse.layout import Warehouse

_EARLIER_RAW_KEY = "earlier raw rows"


class _PartitionFailureCount(NamedTuple):
    """A check's failure count for one partition version.

    An entry without a check marks that version as processed.
    """

    part: str
    version: int
    layer: str | None = None
    column_name: str | None = None
    check_name: str | None = None
    failures: int = 0
    set_aside: bool = False

    @property
    def is_of_raw_rows(self) -> bool:
        return self.layer in ("raw", "staged")


def get_latest_rows_per_symbol(raw_df: DataFrame) -> DataFrame:
    """Return the latest equity row per staged symbol, falling back to any other series.

    Valid and invalid rows are ranked separately and one of each is kept, so the result can replace
    the full input whether or not quarantine is enabled.
    """
    keys = [staged_column_expr("symbol"), fails_any_check(get_raw_row_checks())]
    is_equity = staged_column_expr("series").eqNullSafe(EQUITY_SERIES)
    sort_cols = (is_equity, "trade_date", "ingested_at", "run_date", "run_id", "symbol")
    latest_df = top_n_per_key(
        raw_df.filter(has_required_fields()),
        keys,
        list(map(desc_nulls_last, sort_cols)),
        1,
    )
    return latest_df.selectExpr(*schemas.RAW_PRICES.names)


def invalidate_summary(warehouse: Warehouse) -> None:
    """Force a full scan in the next daily job. Use after replacing or deleting earlier raw rows."""
    tables = (warehouse.newest_raw, warehouse.check_tallies)
    write_atomically(
        [
            Write(t, WriteMode.OVERWRITE, create_empty_df(t.spark, t.schema))
            for t in tables
        ]
    )


class IncrementalBatch:
    """The raw rows not yet covered by the summary, processed as a sequence of runs.

    ``raw`` yields the same new prices and symbols as the full raw table, and ``step`` is the index
    of the first of ``run_dates`` that includes a row. With ``quarantine``, rows that fail a check
    are excluded. The summary changes only when the writes returned by ``check`` are committed.
    """

    def __init__(
        self, warehouse: Warehouse, run_dates: Sequence[date], quarantine: bool
    ):
        self._warehouse = warehouse
        self._run_dates = run_dates
        self._quarantine = quarantine
        self._tallies = [
            _PartitionFailureCount(*row)
            for row in warehouse.check_tallies.read().collect()
        ]
        if quarantine:
            partitions_to_recheck = {
                c.part for c in self._tallies if c.is_of_raw_rows and not c.set_aside
            }
            self._tallies = [
                count
                for count in self._tallies
                if count.part not in partitions_to_recheck
            ]

        self._versions = get_partition_versions(warehouse.raw)
        self._unseen = warehouse.raw.read(self._changed(self._versions))
        self._unseen = self._unseen.withColumn("part", warehouse.raw.partition_folder())
        if self._changed({_EARLIER_RAW_KEY: 0}) and warehouse.earlier_raw is not None:
            earlier_df = warehouse.earlier_raw.withColumn("part", lit(_EARLIER_RAW_KEY))
            self._unseen = self._unseen.unionByName(
                earlier_df, allowMissingColumns=True
            )
        self._versions[_EARLIER_RAW_KEY] = 0

        self._all = self._unseen.unionByName(
            warehouse.newest_raw.read(), allowMissingColumns=True
        )
        self.raw = self.usable(self._all)
        self.step = run_index_expr(
            run_dates, when(isnotnull("load_id"), col("run_date"))
        )

    def usable(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows of ``raw_df`` if quarantine is enabled, otherwise all rows."""
        return get_valid_rows(raw_df) if self._quarantine else raw_df

    def first_steps(self) -> DataFrame:
        """Return each staged ``symbol`` with the first ``step`` in which it appears."""
        return (
            stage_price_versions(self.raw)
            .groupBy("symbol")
            .agg(F.min(self.step).alias("step"))
        )

    def check(self, as_of: datetime) -> tuple[list[FailureCounts], list[Write]]:
        """Return each run's failure counts on the stored tables, and the pending summary writes."""
        fact_versions = get_partition_versions(self._warehouse.fact)
        versions = self._versions | fact_versions
        step_counts = [
            (0, c) for c in self._tallies if versions.get(c.part) == c.version
        ]
        step_counts += [
            (0, _PartitionFailureCount(partition, versions[partition]))
            for partition in self._changed(versions)
        ]
        for partition, step, *check_result in self._count(
            self._changed(fact_versions)
        ).collect():
            step_counts.append(
                (
                    step,
                    _PartitionFailureCount(
                        partition,
                        versions.get(partition),
                        *check_result,
                        self._quarantine
                    ),
                )
            )

        failures_by_run: list[FailureCounts] = [
            Counter() for _ in range(max(1, len(self._run_dates)))
        ]
        for step, count in step_counts:
            if not (self._quarantine and count.is_of_raw_rows):
                for failures in failures_by_run[step:]:
                    failures[
                        count.layer, count.column_name, count.check_name
                    ] += count.failures
        return failures_by_run, self._writes(
            [count for _, count in step_counts if count.part in versions], as_of
        )

    def _changed(self, versions: dict[str, int]) -> list[str]:
        processed = {(count.part, count.version) for count in self._tallies}
        return [
            partition
            for partition, version in versions.items()
            if (partition, version) not in processed
        ]

    def _count(self, fact_partitions: Sequence[str]) -> DataFrame:
        """Count check failures per partition and step.

        The size of the result is bounded by the number of dates, not by the data volume.
        """

        def with_partition_and_step(
            df: DataFrame, partition: Column, step: Column
        ) -> DataFrame:
            return df.withColumns({"part": partition, "step": step})

        fact = self._warehouse.fact
        dimension = self._warehouse.dimension
        fact_step = run_index_expr(self._run_dates, col("run_date"))
        layer_checks = [
            (self._unseen.withColumn("step", self.step), get_raw_row_checks()),
            (
                with_partition_and_step(
                    fact.read(fact_partitions), fact.partition_folder(), fact_step
                ),
                FACT_CHECKS,
            ),
            (
                with_partition_and_step(dimension.read(), lit(dimension.name), lit(0)),
                DIMENSION_CHECKS,
            ),
        ]
        counts = (
            count_failures(df, checks, ["part", "step"]) for df, checks in layer_checks
        )
        return union_all(counts).filter("failures > 0")

    def _writes(
        self, counts: Sequence[_PartitionFailureCount], as_of: datetime
    ) -> list[Write]:
        warehouse = self._warehouse
        table = self._warehouse.check_tallies
        counts_df = create_local_df(table.spark, table.schema, counts).coalesce(1)
        writes = [Write(table, WriteMode.OVERWRITE, counts_df)]
        if self._changed(self._versions):
            writes.append(
                Write(
                    warehouse.newest_raw,
                    WriteMode.OVERWRITE,
                    get_latest_rows_per_symbol(self._all),
                )
            )
            if self._quarantine:
                writes.append(build_quarantine_write(warehouse, self._unseen, as_of))
        return writes


def build_quarantine_write(
    warehouse: Warehouse, raw_df: DataFrame, as_of: datetime
) -> Write:
    """Build a write that quarantines invalid rows not already recorded on the ``as_of`` date."""
    quarantine_date = utc_date(lit(as_of))
    existing_df = warehouse.quarantine.read().filter(
        col("set_aside_on") == quarantine_date
    )
    invalid_df = get_invalid_rows(raw_df).withColumn("set_aside_on", quarantine_date)
    return Write(
        warehouse.quarantine, WriteMode.APPEND, invalid_df.exceptAll(existing_df)
    )
