"""File listings as DataFrames, and small-file compaction."""

from collections.abc import Iterable
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    unix_micros,
    xxhash64,
)

from closebook.operators.joins import broadcast_if_small, skew_join
from closebook.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from closebook.session import checkpoint_rows
from closebook.sources.literals import create_local_df, create_empty_df
from closebook.sources.locations import Location
from closebook.sources.publishing import (
    SUPERSEDED,
    WriteMode,
    find_partial_publishes,
    pending_folder,
)
from closebook.sources.tables import Table

FILE_IDENTITY = schema(
    file_path=STRING, file_size=LONG, file_modification_time=TIMESTAMP
)
TARGET_FILE_BYTES = 128 * 1024 * 1024

_SUPERSEDED_WRITES = schema(
    folder=STRING, table=STRING, files=LONG, bytes=LONG, safe_to_expire=BOOLEAN
)


def file_identity_columns() -> list[Column]:
    """Return the metadata columns that identify a row's source file, even if its path is reused."""
    return [col(f"_metadata.{name}") for name in FILE_IDENTITY.names]


def file_name() -> Column:
    """Return the basename of ``file_path``, which does not change when a file is published."""
    return substring_index("file_path", "/", -1).alias("file_name")


def list_data_files(
    table: Table, partition_dirs: Iterable[str] | None = None
) -> DataFrame:
    """List a table's data files and their partition values, without opening the files.

    If ``partition_dirs`` is given, only those partitions are listed.
    """
    partition_types = {name: table.schema[name].dataType for name in table.partition_by}
    files = table.load(table.spark.read.format("binaryFile"), partition_dirs)
    if files is None:
        return create_empty_df(table.spark, schema(FILE_IDENTITY, **partition_types))
    return files.select(
        *file_identity_columns(),
        *(col(name).cast(dtype) for name, dtype in partition_types.items()),
    )


def count_files_by_partition(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each partition."""
    return (
        list_data_files(table)
        .groupBy(*table.partition_by)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def get_partition_versions(table: Table) -> dict[str, int]:
    """Return a fingerprint per partition that changes when its files do. No files are opened."""
    version = bit_xor(xxhash64(*FILE_IDENTITY.names))
    return dict(
        list_data_files(table).groupBy(table.partition_folder()).agg(version).collect()
    )


class FileSelection:
    """A checkpointed subset of a file listing, used to restrict a scan to those files."""

    def __init__(self, files: DataFrame):
        self.files = checkpoint_rows(files)
        self._modified = unix_micros("file_modification_time")
        self.count, self._oldest = self.files.agg(
            count("*"), F.min(self._modified)
        ).first()

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, which must include ``file_identity_columns``, to the selected files.

        Spark pushes the modification time filter down to the listing, so older files are not read.
        """
        paths = broadcast_if_small(self.files.select("file_path"), self.count)
        recent_df = df.filter(self._modified >= self._oldest)
        return skew_join(recent_df, paths, ["file_path"], "left_semi")


def get_compaction_log(table: Table) -> Table:
    """Return the log table of files that compaction replaced or wrote (``is_output``).

    Output files are logged with their staging path, not their published path.
    """
    partition_types = {name: table.schema[name].dataType for name in table.partition_by}
    log_schema = schema(FILE_IDENTITY, **partition_types, is_output=BOOLEAN)
    return Table(table.spark, table.root, f"{table.name}_compactions", log_schema)


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite every partition that has more files than its size requires, preserving all rows.

    Each partition's rows are hashed into one bucket per output file, so a large partition is
    written by many tasks and a small one by a single task. Partitions that are already compact are
    not read. The new files are published together with their compaction log entries.
    """
    table.recover()
    target_file_count = ceil(col("bytes") / target_file_bytes)
    fragmented = count_files_by_partition(table).filter(
        col("files") > target_file_count
    )
    num_buckets = dict(
        fragmented.select(table.partition_folder(), target_file_count).collect()
    )
    df = table.scan(num_buckets)
    if df is None:
        return
    range_schema = schema(_folder=STRING, _slots=LONG, _last_slot=LONG)
    ranges = zip(
        num_buckets, num_buckets.values(), accumulate(num_buckets.values()), strict=True
    )
    ranges_df = create_local_df(table.spark, range_schema, ranges)
    bucket_id = col("_last_slot") - pmod("_origin", "_slots")
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    bucketed_df = (
        df.withColumns({"_folder": table.partition_folder(), "_origin": row_hash})
        .join(broadcast_if_small(ranges_df, len(num_buckets)), "_folder")
        .repartitionById(sum(num_buckets.values()), bucket_id.cast("int"))
    )
    log = get_compaction_log(table)
    with pending_folder(table.root_location) as pending:
        staged = replace(
            table, root=str(pending / WriteMode.OVERWRITE_PARTITIONS.value)
        )
        staged.as_distributed().write_files(
            bucketed_df.select(*table.schema.names), staged.path
        )
        replaced = list_data_files(table, num_buckets).withColumn(
            "is_output", lit(False)
        )
        written = list_data_files(staged).withColumn("is_output", lit(True))
        log.write_files(
            replaced.unionByName(written),
            str(pending / f"{WriteMode.APPEND}/{log.name}"),
        )


def list_superseded_writes(spark: SparkSession, root: str) -> DataFrame:
    """Return the count and total size of superseded files per write directory and table.

    No job reads them again. A directory is ``safe_to_expire`` once its write is fully published.
    """
    location = Location.of(spark, root)
    superseded_dir = location / SUPERSEDED
    if not superseded_dir.first_file():
        return create_empty_df(spark, _SUPERSEDED_WRITES)
    partial_write_ids = [pending.name for pending in find_partial_publishes(location)]
    write_id, table = (
        regexp_extract("path", f".*/{SUPERSEDED}/(.+?)/(.+?)/", n) for n in (1, 2)
    )
    return (
        spark.read.load(str(superseded_dir), "binaryFile", recursiveFileLookup=True)
        .groupBy(write_id.alias("write"), table.alias("table"))
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .withColumn("folder", concat(lit(f"{superseded_dir}/"), "write"))
        .withColumn("safe_to_expire", ~col("write").isin(partial_write_ids))
        .select(*_SUPERSEDED_WRITES.names)
    )
