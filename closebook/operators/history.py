"""Build and query slowly changing dimension (SCD Type 2) history from full snapshots.

Intervals are half-open: a version is valid from ``valid_from`` (inclusive) to ``valid_to``
(exclusive), which is null for the current version. Any number of snapshots is processed in one
pass, with one window partition per key holding at most one row per snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from closebook.operators.joins import skew_join, broadcast_daily_table


@dataclass(frozen=True)
class Scd2Spec:
    """Column configuration for an SCD Type 2 history.

    ``keys`` identify an entity, ``at`` is the snapshot time column, and a change in any of the
    ``tracked`` columns starts a new version. If ``scope``, a subset of the keys, is set, each scope
    has its own sequence of snapshots.
    """

    keys: Sequence[str]
    at: str
    tracked: Sequence[str] = ()
    scope: Sequence[str] = ()

    def versions(self, df: DataFrame, times_df: DataFrame) -> DataFrame:
        """Return one row per key and run of unchanged values, with its ``observations`` count.

        ``df`` has one row per key and snapshot. ``times_df`` lists all snapshot times, including
        those of empty snapshots. A version is closed when its key is missing from a snapshot.
        """
        return self._collapse(self._with_next_time(df, times_df))

    def advance(
        self, history_df: DataFrame, df: DataFrame, times_df: DataFrame
    ) -> DataFrame:
        """Merge new snapshots into ``history_df``. All must be later than its last change."""
        columns = [*self.keys, *self.tracked]
        is_open = col("valid_to").isNull()
        open_df = history_df.filter(is_open).select(
            *columns, col("valid_from").alias(self.at)
        )
        observations_df = self._until_first(open_df, times_df).unionByName(
            self._with_next_time(df, times_df)
        )
        closed_df = history_df.filter(~is_open).select(
            *columns, "valid_from", "valid_to"
        )
        return closed_df.unionByName(
            self._collapse(observations_df).drop("observations")
        )

    def changes(self, versions_df: DataFrame) -> DataFrame:
        """Convert versions to 'added', 'changed' or 'removed' events with new and old values."""
        window = Window.partitionBy(*self.keys).orderBy("valid_from")
        values = struct(*self.tracked)
        is_contiguous = lag("valid_to").over(window) == col("valid_from")
        annotated_df = versions_df.withColumns(
            {
                "_old": when(is_contiguous, lag(values).over(window)),
                "_ends": ~lead("valid_from").over(window).eqNullSafe(col("valid_to")),
            }
        )

        def build_event(
            time_col: str, kind: Column, new: Column, old: Column
        ) -> Column:
            return struct(
                col(time_col).alias("at"),
                kind.alias("kind"),
                new.alias("new"),
                old.alias("old"),
            )

        change_type = when(col("_old").isNull(), "added").otherwise("changed")
        events = array(
            build_event("valid_from", change_type, values, col("_old")),
            when(
                col("_ends"), build_event("valid_to", lit("removed"), lit(None), values)
            ),
        )
        return annotated_df.select(*self.keys, inline(array_compact(events))).select(
            *self.keys,
            col("at").alias(self.at),
            col("kind").alias("change_type"),
            "new.*",
            *(col("old")[name].alias(f"old_{name}") for name in self.tracked),
        )

    def _in_time_order(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(self.at)

    def _with_next_time(self, df: DataFrame, times_df: DataFrame) -> DataFrame:
        calendar_df = (
            times_df.select(*self.scope, self.at)
            .distinct()
            .withColumn("_next", lead(self.at).over(self._in_time_order(self.scope)))
        )
        observations_df = df.select(*self.keys, *self.tracked, self.at)
        if self.scope:
            return skew_join(observations_df, calendar_df, [*self.scope, self.at])
        return observations_df.join(broadcast_daily_table(calendar_df), self.at)

    def _until_first(self, df: DataFrame, times_df: DataFrame) -> DataFrame:
        first_time = F.min(self.at).alias("_next")
        if self.scope:
            return skew_join(
                df, times_df.groupBy(*self.scope).agg(first_time), self.scope, "left"
            )
        return df.withColumn("_next", times_df.agg(first_time).scalar())

    def _collapse(self, observations_df: DataFrame) -> DataFrame:
        window = self._in_time_order(self.keys)
        is_same_version = lag("_next").over(window).eqNullSafe(col(self.at))
        for name in self.tracked:
            is_same_version &= lag(name).over(window).eqNullSafe(col(name))
        return (
            observations_df.withColumn("_starts", ~is_same_version)
            .withColumn(
                "valid_from", F.max(when(col("_starts"), col(self.at))).over(window)
            )
            .groupBy(*self.keys, *self.tracked, "valid_from")
            .agg(
                max_by("_next", self.at).alias("valid_to"),
                count("*").alias("observations"),
            )
        )


def valid_at(as_of: Column) -> Column:
    """Return a predicate that is true for versions valid at ``as_of``."""
    not_expired = col("valid_to").isNull() | (as_of < col("valid_to"))
    return (col("valid_from") <= as_of) & not_expired
