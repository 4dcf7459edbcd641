"""Upserts and merges into stored tables. Only partitions affected by the source are read.

Partition columns must be derived from the merge keys, so that a key never moves between partitions.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, broadcast, col, isnull, lit

from closebook.operators import joins
from closebook.operators.dedup import latest_per_key
from closebook.operators.sieve import BloomFilter
from closebook.session import checkpoint_rows
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write, write_atomically


class MergeKeyError(ValueError):
    """Raised when a merge source has a null or duplicate key."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``MergeKeyError`` with an example if any key is null or duplicated."""
    has_null = array_contains(array(*map(isnull, keys)), True)
    invalid_key = (
        df.groupBy(*keys).count().filter(has_null | (col("count") > 1)).first()
    )
    if invalid_key:
        raise MergeKeyError(
            f"merge keys must be present and unique, found {invalid_key.asDict()}"
        )


def upsert(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Replace the rows whose key is in ``source``, insert the new keys and keep the rest.

    A source with a schema mismatch, or with null or duplicate keys, is rejected before anything
    is written.
    """
    table.recover()
    table.require_stored_schema(source.schema)
    source = checkpoint_rows(source)
    require_unique_keys(source, keys)
    overwrite_by_key(table, source, keys)


def overwrite_by_key(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None = None,
) -> None:
    """Write ``source``, replacing all stored rows with matching keys, without upsert validation.

    A partition is rewritten only if it has a row to replace; the others are appended to. Where the
    keys to replace are few enough to broadcast, the retained rows are copied without a shuffle.
    Elsewhere, only the rows that pass a ``BloomFilter`` of the keys are shuffled.
    ``source`` is read several times, so it should be stored or checkpointed. If it has many rows
    per key, pass its distinct keys and their partition columns as ``source_keys``.
    """
    table.recover()
    if not table.exists():
        table.append(source)
        return
    source_keys = source if source_keys is None else source_keys
    source_counts = table.rows_per_folder(source_keys)
    key_count = sum(source_counts.values())
    typed_keys = source_keys.select(
        *(col(key).cast(table.schema[key].dataType) for key in keys)
    )
    incoming_keys = joins.broadcast_if_small(typed_keys, key_count)
    bloom = (
        BloomFilter(typed_keys, keys, key_count)
        if key_count > joins.BROADCAST_ROW_LIMIT
        else None
    )

    def read_candidates(partitions: Iterable[str]) -> DataFrame:
        return (
            bloom.candidates(table.read(partitions))
            if bloom
            else table.read(partitions)
        )

    def read_matches(partitions: Iterable[str]) -> DataFrame:
        return read_candidates(partitions).join(incoming_keys, list(keys), "left_semi")

    match_counts = table.rows_per_folder(read_matches(source_counts))
    needs_rewrite = table.partition_folder().isin(list(match_counts))
    writes = []
    if match_counts:
        broadcast_partitions = set(match_counts)
        delete_keys = incoming_keys
        if bloom:
            broadcast_partitions = _select_broadcastable_partitions(
                {p: min(match_counts[p], source_counts[p]) for p in match_counts}
            )
            delete_keys = broadcast(
                read_matches(broadcast_partitions).select(*keys).distinct()
            )
        bloom_partitions = match_counts.keys() - broadcast_partitions
        retained = read_candidates(bloom_partitions).join(
            incoming_keys, list(keys), "left_anti"
        )
        rebalanced = retained.unionByName(source.filter(needs_rewrite)).hint(
            "rebalance", *table.partition_by
        )
        merged = (
            table.read(broadcast_partitions)
            .join(delete_keys, list(keys), "left_anti")
            .unionByName(rebalanced)
        )
        if bloom_partitions:
            merged = merged.unionByName(bloom.others(table.read(bloom_partitions)))
        writes.append(
            Write(table.as_distributed(), WriteMode.OVERWRITE_PARTITIONS, merged)
        )
    if len(match_counts) < len(source_counts):
        writes.append(Write(table, WriteMode.APPEND, source.filter(~needs_rewrite)))
    if writes:
        write_atomically(writes)


def merge_with_reducer(
    table: Table, source: DataFrame, reducer: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge stored and new rows using ``reducer``. Replays are safe if it is idempotent."""
    table.recover()
    table.overwrite_partitions(
        reducer(table.read_partitions_of(source).unionByName(source))
    )


def upsert_latest(
    table: Table, source: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> None:
    """Keep the latest version of each key, regardless of arrival order or batching."""
    merge_with_reducer(
        table, source, lambda df: latest_per_key(df, keys, version_columns)
    )


def classify_merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each source key with its upsert ``merge_action``: 'updated' or 'inserted'."""
    target_keys = target.select(*keys, lit("updated").alias("merge_action"))
    return (
        source.select(*keys)
        .join(target_keys, list(keys), "left")
        .fillna("inserted", "merge_action")
    )


def get_high_water_mark(df: DataFrame, column: str) -> Any:
    """Return the maximum value of ``column``, or None if ``df`` is empty."""
    return df.agg(F.max(column)).first()[0]


def filter_after_high_water_mark(
    df: DataFrame, column: str, high_water_mark: Any
) -> DataFrame:
    """Return the rows strictly after ``high_water_mark``, or all rows if it is None."""
    return (
        df if high_water_mark is None else df.filter(col(column) > lit(high_water_mark))
    )


def _select_broadcastable_partitions(key_counts: dict[str, int]) -> set[str]:
    """Select as many partitions as possible whose changed keys fit in a single broadcast."""
    partitions = sorted(key_counts, key=key_counts.get)
    running_totals = zip(
        partitions, accumulate(map(key_counts.get, partitions)), strict=True
    )
    return {
        partition
        for partition, total in running_totals
        if total <= joins.BROADCAST_ROW_LIMIT
    }
