"""Tables stored as Snappy Parquet, with Hive-style partitioning and a declared schema."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from closebook.session import run_concurrently
from closebook.sources.literals import create_empty_df
from closebook.sources.locations import Location
from closebook.sources.publishing import (
    WriteMode,
    recover_interrupted_writes,
    pending_folder,
    require_fully_published,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


class SchemaChangeError(ValueError):
    """Raised when incoming data does not match the table's schema."""

    def __init__(self, table: str, changes: dict[str, str]):
        self.changes = changes
        details = "; ".join(
            f"column {name} was {change}" for name, change in changes.items()
        )
        super().__init__(f"refusing to write to {table}: {details}")


def diff_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> dict[str, str]:
    """Describe each added, removed or retyped column, ignoring order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in stored_schema}
    new_types = {field.name: field.dataType.simpleString() for field in incoming_schema}
    changes = {name: "added" for name in new_types if name not in old_types}
    for name, old_type in old_types.items():
        if name not in new_types:
            changes[name] = "removed"
        elif new_types[name] != old_type:
            changes[name] = f"retyped from {old_type} to {new_types[name]}"
    return changes


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``<root>/<name>``, with atomic writes.

    Partition columns are dates or date parts, so the partition count is bounded by the date range
    and partition names fit in an in-memory list regardless of table size.
    """

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    @property
    def path(self) -> str:
        """The directory containing the table's files."""
        return f"{self.root.rstrip('/')}/{self.name}"

    @cached_property
    def root_location(self) -> Location:
        """The root directory as a ``Location``."""
        return Location.of(self.spark, self.root)

    @cached_property
    def location(self) -> Location:
        """The table directory as a ``Location``."""
        return self.root_location / self.name

    def recover(self) -> None:
        """Finish any interrupted write under the root. Writers call this before reading."""
        recover_interrupted_writes(self.root_location)

    def exists(self) -> bool:
        """Return whether any data file has been published."""
        require_fully_published(self.root_location)
        return self.location.first_file() is not None

    def partition_folder(self) -> Column:
        """Return an expression for each row's partition path, such as ``run_date=2024-01-15``."""
        segments = []
        for name in self.partition_by:
            value = coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            segments.append(concat(lit(f"{name}="), value))
        return concat_ws("/", *segments)

    def folders_for(self, values: Iterable[object] | None) -> list[str] | None:
        """Return partition paths for values of the first partition column; None means all."""
        return (
            None
            if values is None
            else [f"{self.partition_by[0]}={value}" for value in values]
        )

    def last_folder(self) -> str:
        """Return the relative path of the latest partition. The table must exist."""
        segments = []
        for _ in self.partition_by:
            folders = (self.location / "/".join(segments)).children()
            latest_first = sorted(
                folders, key=lambda f: (len(f.name), f.name), reverse=True
            )
            segments.append(
                next(folder.name for folder in latest_first if folder.first_file())
            )
        return "/".join(segments)

    def load(
        self, reader: DataFrameReader, partitions: Iterable[str] | None
    ) -> DataFrame | None:
        """Load the table or the given partitions with ``reader``; return None if no files exist.

        Unlike a filter, explicit partition paths stop Spark from listing every other partition.
        """
        if not self.exists():
            return None
        if partitions is None:
            return reader.load(self.path)
        existing = [
            name for name in sorted(set(partitions)) if (self.location / name).exists()
        ]
        if not any((self.location / name).first_file() for name in existing):
            return None
        return reader.load(
            [f"{self.path}/{name}" for name in existing], basePath=self.path
        )

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame | None:
        """Return the stored rows with file ``_metadata``, or None if no files exist.

        Columns are matched by name, case-insensitively. Extra columns are not read and missing
        ones are null.
        """
        reader = self.spark.read.format("parquet").schema(self.schema)
        return self.load(
            reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False),
            partitions,
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. A missing table or partition reads as empty."""
        df = self.scan(partitions)
        if df is None:
            return create_empty_df(self.spark, self.schema)
        return df.selectExpr(*self.schema.names)

    def rows_per_folder(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` by partition path."""
        return dict(df.groupBy(self.partition_folder()).count().collect())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` belong to."""
        return self.read(self.rows_per_folder(df) if self.exists() else None)

    def require_stored_schema(self, incoming_schema: StructType) -> None:
        """Raise unless the schema matches the stored files, which older code may have written."""
        stored_schema = self.schema
        if self.exists():
            sample_file = (self.location / self.last_folder()).first_file()
            file_schema = self.spark.read.parquet(str(sample_file)).schema
            stored_schema = StructType(
                [*file_schema, *(self.schema[name] for name in self.partition_by)]
            )
        if changes := diff_schemas(stored_schema, incoming_schema):
            raise SchemaChangeError(self.name, changes)

    def as_distributed(self) -> Self:
        """Return a copy with rebalancing disabled, for data that is already repartitioned."""
        return replace(self, rebalance=False)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        write_atomically([Write(self, WriteMode.APPEND, df)])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        write_atomically([Write(self, WriteMode.OVERWRITE, df)])

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``; an unpartitioned table counts as one."""
        write_atomically([Write(self, WriteMode.OVERWRITE_PARTITIONS, df)])

    def write_files(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory using this table's layout.

        Rebalancing gives a small partition one file and splits a large one across many tasks.
        """
        if changes := diff_schemas(self.schema, df.schema):
            raise SchemaChangeError(self.name, changes)
        df = df.selectExpr(*self.schema.names)
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(path, compression="snappy")


class Write(NamedTuple):
    """A planned write: the target table, write mode and rows."""

    table: Table
    mode: WriteMode
    rows: DataFrame


def write_atomically(writes: Sequence[Write], commit_marker: str | None = None) -> None:
    """Write to one or more tables under the same root directory in a single atomic commit.

    ``commit_marker`` names an empty file, relative to the root, that is published with the data.
    """
    if len({write.table.root for write in writes}) != 1:
        raise ValueError("tables written together must share their root folder")
    first_table = writes[0].table
    with pending_folder(first_table.root_location) as staging_dir:
        run_concurrently(
            first_table.spark,
            [
                partial(
                    table.write_files, df, str(staging_dir / f"{mode}/{table.name}")
                )
                for table, mode, df in writes
            ],
        )
        if commit_marker:
            (staging_dir / f"{WriteMode.APPEND}/{commit_marker}").touch()
    for table, mode, _ in writes:
        _log.info("published %s to %s", mode, table.path)


def has_commit_marker(table: Table, commit_marker: str) -> bool:
    """Return whether a write with this commit marker was published under the table's root."""
    require_fully_published(table.root_location)
    return (table.root_location / commit_marker).exists()
