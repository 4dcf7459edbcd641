"""Streaming reads from landing directories, and replay of stored tables through them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from closebook.sources.files import file_identity_columns
from closebook.sources.inputs import Inputs
from closebook.sources.tables import Table
from closebook.streaming.sinks import process_available

DELIVERIES = 3

# Spark would otherwise ignore a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing_stream(table: Table) -> DataFrame:
    """Stream rows from existing and new files in a table's directory, using its schema.

    Partition columns are declared last because Spark moves them there after partition discovery.
    Otherwise, a stream that starts on an empty directory would have misaligned columns.
    """
    table.location.make_folder()
    read_schema = StructType(
        sorted(table.schema, key=lambda field: field.name in table.partition_by)
    )
    reader = table.spark.readStream.schema(read_schema).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.parquet(table.path)


def stream_landing_files(table: Table) -> DataFrame:
    """Stream the identity and partition values of each existing or new file without opening it."""
    table.location.make_folder()
    partition_fields = [table.schema[name] for name in table.partition_by]
    read_schema = StructType(
        [*StructType.fromDDL(_BINARY_FILE_SCHEMA), *partition_fields]
    )
    reader = table.spark.readStream.schema(read_schema).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.load(table.path, "binaryFile").select(
        *file_identity_columns(), *table.partition_by
    )


class LandingInputs(Inputs):
    """Input tables read as streams, each from its own landing directory."""

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_landing_stream(
            Table(self.spark, self.folder, f"{table}.parquet", schema)
        )


class Replay:
    """Replays stored rows, unchanged, in batches that span equal ranges of ``arrival_col``.

    Used to backfill a new streaming job. ``arrival_col`` must be a non-null integer or temporal
    column; rows with the same value are delivered in the same batch.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        root: str,
        name: str,
        partition_by: Sequence[str] = (),
        deliveries: int = DELIVERIES,
    ):
        self.landing = Table(df.sparkSession, root, name, df.schema, partition_by)
        self.deliveries = deliveries
        self._rows = df
        self._arrival = col(arrival_col)
        self._first, self._last = df.agg(F.min(arrival_col), F.max(arrival_col)).first()

    def stream(self) -> DataFrame:
        """Return a stream of the replayed rows."""
        return read_landing_stream(self.landing)

    def deliver(self, batch_index: int) -> None:
        """Append one batch to the landing table. ``batch_index`` is zero-based."""
        df = self._rows
        if batch_index > 0:
            df = df.filter(self._arrival >= self._start_of(batch_index))
        if batch_index + 1 < self.deliveries:
            df = df.filter(self._arrival < self._start_of(batch_index + 1))
        self.landing.append(df)

    def _start_of(self, batch_index: int) -> Column:
        if self._first is None:
            return lit(None)
        return lit(
            self._first + (self._last - self._first) * batch_index // self.deliveries
        )


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Deliver the batches in order, restarting the stream from its checkpoint for each."""
    for batch_index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            if batch_index < replay.deliveries:
                replay.deliver(batch_index)
        process_available(writer)
