"""Input tables for the jobs, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook import schemas


@dataclass(frozen=True)
class Payloads:
    """Raw responses from the fetcher: index member lists and the members' prices."""

    indexes: DataFrame
    prices: DataFrame


@dataclass(frozen=True)
class Inputs:
    """An input folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def raw_prices(self) -> DataFrame:
        """All price records loaded so far, including duplicates and corrections."""
        return self._read("raw_prices", schemas.RAW_PRICES)

    @property
    def price_payloads(self) -> DataFrame:
        """Raw responses to per-symbol price history requests."""
        return self._read("price_payloads", schemas.PRICE_PAYLOADS)

    @property
    def index_payloads(self) -> DataFrame:
        """Raw responses to index membership requests."""
        return self._read("index_payloads", schemas.INDEX_PAYLOADS)

    @property
    def payloads(self) -> Payloads:
        """The index and price payloads."""
        return Payloads(self.index_payloads, self.price_payloads)

    @property
    def ledger(self) -> DataFrame:
        """Status entries recorded by previous ingestion runs."""
        return self._read("ingest_ledger", schemas.LEDGER)

    @property
    def stock_extracts(self) -> DataFrame:
        """Periodic full extracts of company names, sectors and ISINs."""
        return self._read("stock_extracts", schemas.STOCK_EXTRACTS)

    @property
    def run_logs(self) -> DataFrame:
        """The fetcher's log, one JSON object per line."""
        return self._read("run_logs", schemas.RUN_LOGS)

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
