"""Warehouse table definitions: schemas, partitioning and sort order."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook import schemas
from closebook.plans.prices import PRICE_KEY
from closebook.plans.stocks import NAME_SCD2_SPEC, STOCK_SCD2_SPEC, as_history_rows
from closebook.quality.suite import CHECK_LABELS, CHECK_RESULTS
from closebook.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, schema
from closebook.sources.files import FILE_IDENTITY
from closebook.sources.tables import Table
from closebook.warehouse.histories import Scd2History


def month_partitioned_table(
    spark: SparkSession, root: str, name: str, table_schema: StructType
) -> Table:
    """Define a price table partitioned by year and month, each file sorted by symbol and date."""
    return Table(spark, root, name, table_schema, schemas.MONTH.names, PRICE_KEY)


class Warehouse:
    """The warehouse tables under one root folder.

    ``earlier_raw`` holds historical raw rows that predate this warehouse, as a DataFrame or a
    Parquet path. They are part of the raw table but are read in place, which avoids copying a
    large history. The daily job reads them once and assumes they are immutable.
    """

    def __init__(
        self, spark: SparkSession, root: str, earlier_raw: DataFrame | str | None = None
    ):
        self.spark = spark
        self._earlier = earlier_raw
        self.earlier_path = earlier_raw if isinstance(earlier_raw, str) else None

        def make_table(name: str, table_schema: StructType) -> Table:
            return Table(spark, root, name, table_schema)

        def make_stock_history(name: str) -> Scd2History:
            return Scd2History(
                spark,
                root,
                name,
                STOCK_SCD2_SPEC,
                schemas.STOCK_HISTORY,
                as_history_rows,
            )

        raw_schema = schema(schemas.RAW_PRICES, load_id=STRING, folder_symbol=STRING)
        self.raw = Table(
            spark,
            root,
            "raw_prices",
            raw_schema,
            ["run_date"],
            ["trade_date", "symbol"],
        )
        self.loaded_files = make_table(
            "loaded_files", schema(FILE_IDENTITY, run_date=DATE, load_id=STRING)
        )
        self.newest_raw = make_table("newest_raw_prices", schemas.RAW_PRICES)

        self.staging = month_partitioned_table(
            spark, root, "staging_prices", schema(schemas.STAGED, schemas.MONTH)
        )
        self.curated = month_partitioned_table(
            spark, root, "curated_prices", schemas.ENRICHED
        )
        self.fact = month_partitioned_table(
            spark, root, "daily_prices", schemas.VERSIONED_FACT
        )
        self.fact_drift = make_table(
            "fact_drift", schema(schemas.FACT_DRIFT, found_at=TIMESTAMP)
        )

        self.dimension = make_table("stocks", schemas.DIMENSION)
        self.described_dimension = make_table(
            "described_stocks", schemas.DESCRIBED_DIMENSION
        )
        self.history = make_stock_history("stock_history")
        self.classification_history = make_stock_history("classification_history")
        self.name_history = Scd2History(
            spark, root, "name_history", NAME_SCD2_SPEC, schemas.NAME_HISTORY
        )

        self.check_results = make_table(
            "check_results", schema(CHECK_RESULTS, checked_at=TIMESTAMP)
        )
        part_version_schema = schema(part=STRING, version=LONG)
        self.check_tallies = make_table(
            "check_tallies",
            schema(part_version_schema, CHECK_LABELS, failures=LONG, set_aside=BOOLEAN),
        )
        quarantine_schema = schema(schemas.RAW_PRICES, CHECK_LABELS, set_aside_on=DATE)
        self.quarantine = Table(
            spark, root, "quarantined_prices", quarantine_schema, ["set_aside_on"]
        )

    @cached_property
    def earlier_raw(self) -> DataFrame | None:
        """The historical raw rows that predate this warehouse, if any."""
        if self.earlier_path:
            return self.spark.read.schema(schemas.RAW_PRICES).parquet(self.earlier_path)
        return self._earlier

    def raw_prices(self) -> DataFrame:
        """Return the full raw table. ``load_id`` is null for rows that predate this warehouse."""
        loaded_rows = self.raw.read()
        if self.earlier_raw is None:
            return loaded_rows
        return loaded_rows.unionByName(self.earlier_raw, allowMissingColumns=True)
