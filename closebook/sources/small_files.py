"""Distributed listing and reading of directories with very many small files.

Spark's file sources hold the full directory listing on the driver and create a reader for each
file. Here the listing is an ordinary DataFrame. Spark's built-in source is used only as a fallback
for file systems that Arrow cannot open.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.schemas import BINARY, LONG, STRING, schema
from closebook.sources.files import FILE_IDENTITY, FileSelection, file_identity_columns
from closebook.sources.literals import create_local_df, create_empty_df
from closebook.sources.locations import Location

_FILES_PER_TASK = 10_000
_BATCH_BYTES = 4 * 1024 * 1024

# Directory entries have a null file_size.
_ENTRIES_SCHEMA = schema(file_path=STRING, file_size=LONG, modified_millis=LONG)
_CONTENTS_SCHEMA = schema(FILE_IDENTITY, content=BINARY)

# Match Spark's path escaping so a file has the same identity whether Spark or Arrow lists it.
_URI_UNSAFE_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


class SmallFileReader:
    """Reads files under ``folder`` that end in ``suffix``, skipping hidden and empty files.

    The listing is repartitioned after each of the first ``levels`` directory levels.
    """

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str = "", levels: int = 2
    ):
        self._spark = spark
        self._suffix = suffix
        self._levels = levels
        self._tasks = spark.sparkContext.defaultParallelism
        location = Location.of(spark, folder)
        self._folder = (
            _arrow_folder(_to_uri(str(location))) if location.exists() else None
        )
        self._scanned = None
        if not self._folder and location.first_file():
            reader = spark.read.options(
                recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
            )
            self._scanned = reader.load(folder, "binaryFile").select(
                *file_identity_columns(), "content"
            )

    def listing(self) -> DataFrame:
        """Return the identity columns of each file without opening it."""
        if self._scanned is not None:
            return self._scanned.select(*FILE_IDENTITY.names)
        if not self._folder:
            return create_empty_df(self._spark, FILE_IDENTITY)
        entries = create_local_df(
            self._spark, _ENTRIES_SCHEMA, [(self._folder.uri, None, None)]
        )
        for _ in range(self._levels):
            entries = entries.mapInArrow(
                partial(self._folder.unfold, deep=False), _ENTRIES_SCHEMA
            )
            entries = entries.repartition(self._tasks, "file_path")
        return (
            entries.mapInArrow(partial(self._folder.unfold, deep=True), _ENTRIES_SCHEMA)
            .where(col("file_path").endswith(self._suffix) & (col("file_size") > 0))
            .withColumn("file_modification_time", timestamp_millis("modified_millis"))
            .select(*FILE_IDENTITY.names)
        )

    def contents(self, selection: FileSelection) -> DataFrame:
        """Return the identity columns and ``content`` of the selected files."""
        if self._scanned is not None:
            return selection.rows_in(self._scanned)
        if not selection.count:
            return create_empty_df(self._spark, _CONTENTS_SCHEMA)
        num_tasks = max(
            min(self._tasks, selection.count),
            math.ceil(selection.count / _FILES_PER_TASK),
        )
        files = selection.files.select(*FILE_IDENTITY.names).repartition(
            num_tasks, "file_path"
        )
        return files.mapInArrow(self._folder.read, _CONTENTS_SCHEMA)


def parse_parquet_files(files: DataFrame, declared_schema: StructType) -> DataFrame:
    """Parse each file's Parquet ``content`` into rows, keeping ``file_path`` and other metadata.

    Columns are matched by name, case-insensitively. Extra columns are dropped and missing ones are
    null. A corrupt file or an incompatible column type fails the job.
    """
    arrow_schema = to_arrow_schema(declared_schema)
    metadata_schema = files.drop("content").schema

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = map(
                _parse_parquet, batch["file_path"].to_pylist(), batch["content"]
            )
            offset = 0
            for _, schema_group in groupby(parsed, lambda file: file[1].schema):
                paths, tables = zip(*schema_group, strict=True)
                combined = pa.concat_tables(tables)
                arrays = [
                    _cast_to_declared_type(combined, field, paths[0])
                    for field in arrow_schema
                ]
                file_indices = np.repeat(
                    np.arange(len(paths)), [len(table) for table in tables]
                )
                arrays += (
                    batch.select(metadata_schema.names)
                    .take(offset + file_indices)
                    .columns
                )
                yield pa.record_batch(
                    arrays, [*arrow_schema.names, *metadata_schema.names]
                )
                offset += len(paths)

    return files.mapInArrow(parse_batches, schema(declared_schema, metadata_schema))


class _ArrowFolder:
    """A directory that executors access through an Arrow file system."""

    def __init__(self, uri: str):
        self.uri = uri
        self.file_system, self.path = FileSystem.from_uri(quote(uri, safe="%/:@"))

    def unfold(
        self, batches: Iterator[pa.RecordBatch], deep: bool
    ) -> Iterator[pa.RecordBatch]:
        """Expand each directory into its children or, if ``deep``, recursively into its files."""
        for batch in batches:
            yield batch.filter(batch["file_size"].is_valid())
            entries = [
                {
                    "file_path": self.uri + _to_uri(entry.path.removeprefix(self.path)),
                    "file_size": entry.size if entry.is_file else None,
                    "modified_millis": (
                        entry.mtime_ns // 1_000_000 if entry.is_file else None
                    ),
                }
                for uri in batch["file_path"]
                .filter(batch["file_size"].is_null())
                .to_pylist()
                for entry in self._entries(self._path_of(uri), deep)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each file into a ``content`` column, yielding batches of a few megabytes."""
        for batch in batches:
            chunk_ids = np.cumsum(batch["file_size"].to_numpy()) // _BATCH_BYTES
            for chunk_id in np.unique(chunk_ids):
                files = batch.filter(chunk_ids == chunk_id)
                contents = [
                    self._content_of(uri) for uri in files["file_path"].to_pylist()
                ]
                yield files.append_column("content", pa.array(contents, pa.binary()))

    def _entries(self, path: str, deep: bool) -> Iterator[FileInfo]:
        for entry in self.file_system.get_file_info(FileSelector(path)):
            if _is_hidden(entry.base_name):
                continue
            if entry.type == FileType.Directory:
                yield from self._entries(entry.path, deep) if deep else [entry]
            elif entry.is_file:
                yield entry

    def _content_of(self, uri: str) -> bytes:
        with self.file_system.open_input_file(self._path_of(uri)) as file:
            return file.read()

    def _path_of(self, uri: str) -> str:
        return self.path + unquote(uri.removeprefix(self.uri))


def _arrow_folder(uri: str) -> _ArrowFolder | None:
    try:
        folder = _ArrowFolder(uri)
        file_type = folder.file_system.get_file_info(folder.path).type
    except (pa.ArrowException, OSError):
        return None
    return folder if file_type == FileType.Directory else None


def _to_uri(path: str) -> str:
    return _URI_UNSAFE_CHARS.sub(lambda match: quote(match[0]), path)


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _parse_parquet(path: str, content: pa.BinaryScalar) -> tuple[str, pa.Table]:
    """Parse Parquet bytes and return the path with the resulting Arrow table.

    Uses ``ParquetReader`` directly because ``ParquetFile`` indexes every file's columns in Python.
    """
    try:
        reader = pq.ParquetReader()
        reader.open(
            pa.BufferReader(content.as_buffer()), coerce_int96_timestamp_unit="us"
        )
        return path, reader.read_all(use_threads=False)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"could not read {path}: {error}") from error


def _cast_to_declared_type(table: pa.Table, field: pa.Field, path: str) -> pa.Array:
    indices = [
        i
        for i, name in enumerate(table.column_names)
        if name.lower() == field.name.lower()
    ]
    if not indices:
        return pa.nulls(len(table), field.type)
    if len(indices) > 1:
        raise ValueError(f"{path} has column {field.name} more than once")
    values = table.column(indices[0])
    if not _is_compatible_type(values.type, field.type):
        raise ValueError(
            f"column {field.name} of {path} is {values.type}, not {field.type}"
        )
    if pa.types.is_string(field.type):
        return values.cast(pa.binary()).combine_chunks().view(field.type)
    return values.cast(field.type).combine_chunks()


def _is_compatible_type(actual: pa.DataType, declared: pa.DataType) -> bool:
    if pa.types.is_dictionary(actual):
        return _is_compatible_type(actual.value_type, declared)
    if actual in (declared, pa.null()):
        return True
    if pa.types.is_string(declared):
        return actual in (
            pa.large_string(),
            pa.string_view(),
            pa.binary(),
            pa.large_binary(),
        )
    if pa.types.is_float64(declared):
        return actual in (
            pa.float32(),
            pa.int8(),
            pa.int16(),
            pa.int32(),
            pa.uint8(),
            pa.uint16(),
        )
    if pa.types.is_int64(declared):
        return pa.types.is_integer(actual)
    return pa.types.is_timestamp(declared) and pa.types.is_timestamp(actual)
