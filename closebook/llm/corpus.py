"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """A corpus stored as one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embeddings with columns ``vec_id`` and ``embedding``, a numeric array."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
