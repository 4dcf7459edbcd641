"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closebook.session import checkpoint_rows, get_checkpoint_dir
from closebook.sources.locations import Location

Store = Callable[[DataFrame], DataFrame]

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as a temporary compressed Parquet table.

    The tables are deleted when the block exits. Any result used afterwards must be checkpointed
    inside the block with ``checkpoint_and_clean_shuffle``.
    """
    staging_dir = (
        Location.of(spark, get_checkpoint_dir(spark)) / f"work-{uuid.uuid4().hex}"
    )
    cleanup = staging_dir.make_discardable()

    def materialize(df: DataFrame) -> DataFrame:
        path = str(staging_dir / uuid.uuid4().hex)
        with _eager_shuffle_cleanup(spark):
            df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        cleanup()


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and delete its upstream shuffle files."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return checkpoint_rows(df.select("*"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)
