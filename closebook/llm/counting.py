"""Find duplicates in a large collection of mostly unique hashes.

A grouped count would shuffle one row per hash. Instead, each task sorts and pre-aggregates its
hashes and emits one row per hash range, so a hash costs eight bytes regardless of how often it
occurs in the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.arrays import to_list_array

HASHES_PER_CHUNK = 1 << 21

_RANGES_PER_PARTITION = 8


def count_duplicate_hashes(
    hashes: DataFrame, estimated_count: int, at_once: int = HASHES_PER_CHUNK
) -> DataFrame:
    """Return each duplicate value in the single column of ``hashes``, with its count as ``size``.

    Values must be non-null longs, uniformly distributed apart from duplicates. ``estimated_count``
    is their approximate number. It does not affect the result, and only sizes the ranges so that a
    task holds about ``at_once`` hashes in memory.
    """
    (hash_column,) = hashes.columns
    num_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = (
        64
        - max(
            _RANGES_PER_PARTITION * num_partitions, estimated_count // at_once
        ).bit_length()
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, at_once):
            values, counts = np.unique(chunk, return_counts=True)
            prefixes = values >> shift
            bounds = np.concatenate(
                [[0], np.flatnonzero(np.diff(prefixes)) + 1, [len(values)]]
            )
            list_arrays = to_list_array(values, bounds), to_list_array(counts, bounds)
            yield pa.record_batch(
                [prefixes[bounds[:-1]], *list_arrays], ["prefix", "values", "counts"]
            )

    def count_duplicates(group: pa.Table) -> pa.Table:
        values = group["values"].combine_chunks().flatten().to_numpy()
        extra_counts = group["counts"].combine_chunks().flatten().to_numpy() - 1
        unique_values, counts = np.unique(values, return_counts=True)
        np.add.at(
            counts,
            np.searchsorted(unique_values, values[extra_counts > 0]),
            extra_counts[extra_counts > 0],
        )
        return pa.table(
            {hash_column: unique_values[counts > 1], "size": counts[counts > 1]}
        )

    return (
        hashes.mapInArrow(
            pre_aggregate, "prefix long, values array<long>, counts array<long>"
        )
        .groupBy("prefix")
        .applyInArrow(count_duplicates, f"`{hash_column}` long, size long")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the first column in non-empty chunks of about ``chunk_size`` values."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        count += len(batch)
        if count >= chunk_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
