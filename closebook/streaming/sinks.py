"""Streaming sinks that write micro-batches to tables.

Every streaming job returns a writer that has not been started, so the caller picks the trigger:
call ``process_available`` on a schedule, or set a processing-time trigger and leave it running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from closebook.sources.tables import Table, Write, has_commit_marker, write_atomically

_STREAMS_FOLDER = "streams"


def foreach_batch(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``process_batch``, which must be idempotent, on every micro-batch.

    The checkpoint is stored under the root folder of ``table``, the stream's main output.
    """
    return _build_writer(stream, table, lambda batch_df, _: process_batch(batch_df))


def publish_each_batch(
    stream: DataFrame, table: Table, build_writes: Callable[[DataFrame], list[Write]]
) -> DataStreamWriter:
    """Commit each micro-batch's writes exactly once, along with a commit marker for the batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"{_STREAMS_FOLDER}/{table.name}/published/{batch_id}"
        if not has_commit_marker(table, commit_marker):
            write_atomically(build_writes(batch_df), commit_marker)

    return _build_writer(stream, table, commit_batch)


def process_available(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _build_writer(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    def recover_and_process(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        process_batch(batch_df, batch_id)

    checkpoint_path = f"{table.root}/{_STREAMS_FOLDER}/{table.name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(recover_and_process)
