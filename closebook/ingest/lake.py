"""The raw data lake and its ingestion metadata tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from closebook import schemas
from closebook.functions.dates import on_run_dates
from closebook.ingest.batches import RUN_TOTALS_SCHEMA
from closebook.ingest.ledger import LEDGER_KEY, get_ledger_state
from closebook.ingest.verdicts import (
    ACCEPTED,
    BATCH_KEY,
    QUARANTINE_SCHEMA,
    lake_rows,
    build_quarantine_rows,
    with_resolutions,
)
from closebook.operators.merge import overwrite_by_key, upsert_latest
from closebook.sources.tables import Table

RUN_SUMMARIES_SCHEMA = schemas.schema(
    RUN_TOTALS_SCHEMA, ingest_id=schemas.STRING, duration_seconds=schemas.DOUBLE
)


class Lake:
    """Typed price rows partitioned by run date, plus the ledger, quarantine and run summaries.

    Each partition holds a few large files sorted by requested symbol, avoiding a small file per
    symbol. ``legacy_ledger`` holds entries that predate this lake; they are read in place.
    """

    def __init__(
        self, spark: SparkSession, root: str, legacy_ledger: DataFrame | None = None
    ):
        def make_partitioned_table(
            name: str, schema: StructType, *sort_by: str
        ) -> Table:
            return Table(spark, root, name, schema, ["run_date"], sort_by)

        self.prices = make_partitioned_table(
            "prices", schemas.LAKE, "requested_symbol", "trade_date"
        )
        self.ledger = make_partitioned_table("ledger", schemas.LEDGER)
        self.quarantine = make_partitioned_table("failed_payloads", QUARANTINE_SCHEMA)
        self.run_summaries = Table(spark, root, "run_summaries", RUN_SUMMARIES_SCHEMA)
        self._earlier_ledger = legacy_ledger

    def batch_folder(self) -> Column:
        """``lake_path``: the folder that holds the batches of a row's run date."""
        partition_dir = self.prices.partition_folder()
        return concat(lit(f"{self.prices.path}/"), partition_dir).alias("lake_path")

    def progress(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Return each symbol's state for ``run_dates`` (default all); empty if no ledger exists."""
        entries = self.ledger.read(self.ledger.folders_for(run_dates))
        if self._earlier_ledger is not None:
            entries = entries.unionByName(
                self._earlier_ledger.filter(on_run_dates(run_dates))
            )
        return get_ledger_state(entries)

    def record_progress(self, entries: DataFrame) -> None:
        """Upsert entries into the ledger, keeping the highest ``seq`` per key."""
        upsert_latest(self.ledger, entries, LEDGER_KEY, ["seq"])

    def record_failures(self, validated: DataFrame) -> None:
        """Quarantine each failed payload once, with its reason, and mark resolved failures."""
        self.quarantine.recover()
        existing = self.quarantine.read_partitions_of(validated)
        failures = existing.unionByName(build_quarantine_rows(validated))
        self.quarantine.overwrite_partitions(with_resolutions(failures, validated))

    def store_batches(self, validated: DataFrame) -> None:
        """Overwrite each batch with its accepted payload. Expects at most one per batch."""
        accepted = validated.filter(col("outcome") == ACCEPTED)
        overwrite_by_key(
            self.prices, lake_rows(accepted), BATCH_KEY, source_keys=accepted
        )
