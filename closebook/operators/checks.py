"""Declarative data quality checks. All row-level checks on a table are counted in a single scan.

Null values fail ``not_null`` and pass every other check.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)

from closebook.functions.dates import seconds_between
from closebook.operators.joins import BROADCAST_ROW_LIMIT


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that validates each value of a column independently."""

    name: str
    column: str
    offends: Callable[[Column], Column]
    layer: str = ""

    def fails(self) -> Column:
        """Return a non-null predicate that is true for rows that fail this check."""
        return coalesce(self.offends(col(self.column)), lit(False))


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check on a column. Each duplicated value counts as one failure."""

    column: str
    name: str = "unique"
    layer: str = ""


Check = RowCheck | UniqueCheck


def not_null(column: str) -> RowCheck:
    """Check that values are not null."""
    return RowCheck("not_null", column, isnull)


def not_empty(column: str) -> RowCheck:
    """Check that strings are not empty after trimming spaces."""
    return RowCheck("not_empty", column, lambda value: trim(value) == "")


def between(column: str, low: float, high: float) -> RowCheck:
    """Check that values are between ``low`` and ``high``, inclusive. NaN fails."""
    return RowCheck("between", column, lambda value: ~value.between(low, high))


def accepted_values(column: str, values: Collection[str]) -> RowCheck:
    """Check that values belong to a fixed set (case-sensitive)."""
    return RowCheck("accepted_values", column, lambda value: ~value.isin(*values))


def unique(column: str) -> UniqueCheck:
    """Check that values are unique."""
    return UniqueCheck(column)


def with_layer(layer: str, *checks: Check) -> tuple[Check, ...]:
    """Return copies of the checks labelled with the layer they are declared on."""
    return tuple(replace(check, layer=layer) for check in checks)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_failures(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check with ``layer``, ``column_name``, ``check_name`` and ``failures``.

    If ``by`` is given, counts are grouped by those columns. A duplicated value is attributed to the
    maximum of each grouping column across its rows.
    """

    def aggregate(
        source_df: DataFrame, conditions: Sequence[tuple[Check, Column]]
    ) -> DataFrame:
        results = [
            struct(*_labels(check), count_if(is_failure).alias("failures"))
            for check, is_failure in conditions
        ]
        totals_df = source_df.groupBy(*by).agg(array(*results).alias("results"))
        return totals_df.select(*by, inline("results"))

    row_conditions = [
        (check, check.fails()) for check in checks if isinstance(check, RowCheck)
    ]
    result_dfs = [aggregate(df, row_conditions)] if row_conditions else []
    for check in checks:
        if isinstance(check, UniqueCheck):
            max_exprs = (F.max(key).alias(key) for key in by)
            duplicates_df = find_duplicate_keys(
                _find_duplicate_candidates(df, check.column), [check.column], *max_exprs
            )
            result_dfs.append(aggregate(duplicates_df, [(check, lit(True))]))
    return union_all(result_dfs)


def fails_any_check(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true for rows that fail at least one check."""
    return reduce(lambda left, right: left | right, (check.fails() for check in checks))


def get_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each failing row once per failed check, with that check's labels."""
    failures = array(
        *(when(check.fails(), struct(*_labels(check))) for check in checks)
    )
    return df.filter(fails_any_check(checks)).select(
        "*", inline(array_compact(failures))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return duplicate keys with ``occurrences`` and extra aggregates, skipping keys with nulls."""
    for key in keys:
        df = df.filter(isnotnull(key))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("occurrences"), *agg_exprs)
        .filter(col("occurrences") > 1)
    )


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    count_col: Column | str | None = None,
) -> DataFrame:
    """Return child ``key`` values with no matching parent, and their ``child_rows`` counts.

    For pre-aggregated input, ``count_col`` is the number of rows each child row represents. Both
    sides are reduced to one row per key first, so frequent keys do not skew the join.
    """
    row_count = count("*") if count_col is None else F.sum(count_col)
    child_keys_df = (
        child_df.filter(isnotnull(key)).groupBy(key).agg(row_count.alias("child_rows"))
    )
    return child_keys_df.join(parent_df.select(key).distinct(), key, "left_anti")


def freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Check the age of the latest ``column`` value at each check time. Empty tables get 'error'."""
    latest_col = f"newest_{column}"
    age = col("age_seconds")
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(column).alias(latest_col))
        .select(explode(array(*map(lit, check_times))).alias("as_of"), latest_col)
        .withColumn("age_seconds", seconds_between(latest_col, "as_of"))
        .withColumn("status", status)
    )


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with duplicate values, plus some false positives, shuffling only hashes.

    Duplicate hashes are mapped to a bounded number of buckets, so they can always be broadcast.
    """
    hashed_df = df.filter(isnotnull(column)).withColumn("_digest", xxhash64(column))
    bucket = pmod("_digest", lit(BROADCAST_ROW_LIMIT))
    buckets_df = (
        find_duplicate_keys(hashed_df, ["_digest"])
        .select(bucket.alias("_bucket"))
        .distinct()
    )
    return hashed_df.join(broadcast(buckets_df), bucket == col("_bucket"), "left_semi")


def _labels(check: Check) -> list[Column]:
    labels = {
        "layer": check.layer,
        "column_name": check.column,
        "check_name": check.name,
    }
    return [lit(value).alias(name) for name, value in labels.items()]
