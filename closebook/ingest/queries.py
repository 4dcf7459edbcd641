"""Queries that run the ingest job, or individual steps, on a directory of input tables.

Queries that write data use a new temporary lake and return the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DataType

from closebook import schemas
from closebook.ingest import batches, indexes, ledger, records, verdicts
from closebook.ingest.job import IngestRun, ingest
from closebook.ingest.lake import Lake
from closebook.ingest.ledger import LEDGER_KEY
from closebook.ingest.verdicts import BATCH_KEY, COUNTS
from closebook.operators.dedup import earliest_per_key, latest_per_key
from closebook.session import checkpoint_rows, create_scratch_dir
from closebook.sources.inputs import Inputs


def index_constituents(spark: SparkSession, folder: str) -> DataFrame:
    """Return index members per run date, preserving the source spelling and position."""
    return indexes.extract_constituents(Inputs(spark, folder).index_payloads)


def index_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return member quotes from the latest payload per index and run date."""
    return indexes.extract_member_quotes(Inputs(spark, folder).index_payloads)


def index_membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the membership intervals for each index and stock."""
    return indexes.build_membership_intervals(Inputs(spark, folder).index_payloads)


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request date range for each run date and member."""
    return ledger.build_fetch_requests(_load_due_batches(spark, folder)).drop(
        "lake_path"
    )


def partition_location(
    spark: SparkSession, folder: str, lake_root: str = "raw"
) -> DataFrame:
    """Return the partition path an ingest records in its ledger for each run date and member."""
    return _load_due_batches(spark, folder).select(
        *LEDGER_KEY, Lake(spark, lake_root).batch_folder()
    )


def pending_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending fetch requests with their date range and lake path."""
    return ledger.get_pending_requests(
        index_constituents(spark, folder), Inputs(spark, folder).ledger
    )


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missed weekday runs to backfill for each symbol."""
    return ledger.find_missed_runs(Inputs(spark, folder).ledger)


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert ledger entries out of order, 'done' entries first, and return the resulting state."""
    entries = Inputs(spark, folder).ledger
    lake = Lake(spark, create_scratch_dir(spark))
    is_done = col("status").eqNullSafe(ledger.DONE)
    lake.record_progress(entries.filter(is_done))
    lake.record_progress(entries.filter(~is_done))
    return lake.progress()


def price_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's records for the requested year and series as raw strings."""
    exploded = records.explode_records(
        batches.with_latest_payload(
            _load_due_batches(spark, folder), Inputs(spark, folder).price_payloads
        )
    )
    trade_date, series = (
        records.typed_field(col("record"), name) for name in ("trade_date", "series")
    )
    return exploded.filter(verdicts.was_requested(trade_date, series)).select(
        *BATCH_KEY, "pos", "record.*"
    )


def map_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Map the records of all parseable price payloads to the typed raw columns."""
    return records.extract_typed_records(Inputs(spark, folder).price_payloads)


def fallback_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's symbol, series and date strings from the primary or fallback key."""
    text_columns = (
        records.text_field(col("record"), name).alias(name)
        for name in records.TEXT_KEYS
    )
    exploded = records.explode_records(Inputs(spark, folder).price_payloads)
    return exploded.select("payload_id", "pos", *text_columns)


def coerce_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's prices and amounts as doubles; invalid values become null."""
    return _select_columns_by_type(spark, folder, schemas.DOUBLE)


def coerce_longs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's counts as longs, truncating toward zero; null if invalid or too large."""
    return _select_columns_by_type(spark, folder, schemas.LONG)


def typed_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each record's date and numeric fields to their declared types."""
    return _select_columns_by_type(
        spark, folder, schemas.DATE, schemas.DOUBLE, schemas.LONG
    )


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's lineage columns: the fetch timestamp and run ID."""
    return map_raw_records(spark, folder).select(
        "payload_id", "pos", *schemas.LINEAGE.names
    )


def enforce_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all price payloads, quarantine the failures and return the validation results."""
    validated = checkpoint_rows(_load_validated_payloads(spark, folder).drop("kept"))
    Lake(spark, create_scratch_dir(spark)).record_failures(validated)
    return validated.select("payload_id", *BATCH_KEY, "outcome", *COUNTS)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per symbol and date in each accepted payload, with its position."""
    deduplicated = verdicts.explode_kept_records(
        _load_validated_payloads(spark, folder)
    )
    return deduplicated.select("payload_id", "pos", *records.raw_columns())


def symbol_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's latest payload outcome and row counts before and after deduplication."""
    latest = latest_per_key(
        _load_validated_payloads(spark, folder), BATCH_KEY, ["payload_id"]
    )
    return latest.select(*BATCH_KEY, "outcome", "rows_read", "distinct_rows")


def lake_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write each batch's latest accepted payload and return the stored rows."""
    lake = Lake(spark, create_scratch_dir(spark))
    lake.store_batches(
        latest_per_key(
            _load_accepted_payloads(spark, folder), BATCH_KEY, ["payload_id"]
        )
    )
    return _read_stored_rows(lake)


def lake_rewrite_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write each batch's first accepted payload, then its latest refetch; return stored rows."""
    accepted = checkpoint_rows(_load_accepted_payloads(spark, folder))
    lake = Lake(spark, create_scratch_dir(spark))
    earliest = earliest_per_key(accepted, BATCH_KEY, ["payload_id"])
    latest = latest_per_key(accepted, BATCH_KEY, ["payload_id"])
    lake.store_batches(earliest)
    lake.store_batches(
        checkpoint_rows(
            latest.join(earliest.select("payload_id"), "payload_id", "left_anti")
        )
    )
    return _read_stored_rows(lake)


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all index members for all run dates and return the stored rows."""
    lake = Lake(spark, create_scratch_dir(spark))
    ingest(lake, Inputs(spark, folder).payloads)
    return _read_stored_rows(lake)


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report what an ingest would read per pending symbol, writing no rows or ledger entries."""
    inputs = Inputs(spark, folder)
    run = ingest(
        Lake(spark, create_scratch_dir(spark), inputs.ledger),
        inputs.payloads,
        dry_run=True,
    )
    outcome = col("outcome")
    return run.batches.filter(outcome != batches.SKIPPED).select(
        "run_date",
        col("requested_symbol").alias("symbol"),
        "payload_id",
        (~outcome.isin(verdicts.MISSING, verdicts.UNREADABLE)).alias("readable"),
        "rows_read",
    )


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an ingest interrupted between its write and ledger update; return batch outcomes."""
    inputs = Inputs(spark, folder)
    lake = Lake(spark, create_scratch_dir(spark), inputs.ledger)
    IngestRun(lake, inputs.payloads).write_rows()
    run = ingest(lake, inputs.payloads)

    outcome = col("outcome")
    final_outcome = (
        when(outcome == verdicts.ACCEPTED, "written")
        .when(outcome.isin(*verdicts.FAILURES), "failed")
        .otherwise(outcome)
    )
    row_counts = (
        lake.prices.read().groupBy(*BATCH_KEY).agg(count("*").alias("lake_rows"))
    )
    return (
        run.batches.join(row_counts, list(BATCH_KEY), "left")
        .withColumnRenamed("requested_symbol", "symbol")
        .join(lake.progress(), LEDGER_KEY, "left")
        .select(*LEDGER_KEY, final_outcome.alias("outcome"), "lake_rows", "is_done")
        .fillna({"lake_rows": 0, "is_done": False})
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals and status for each run date and index."""
    inputs = Inputs(spark, folder)
    members = checkpoint_rows(index_constituents(spark, folder))
    validated = batches.validate_batches(
        members, inputs.price_payloads, ledger.get_ledger_state(inputs.ledger)
    )
    return batches.compute_run_totals(inputs.index_payloads, members, validated)


def _load_due_batches(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.get_due_batches(index_constituents(spark, folder))


def _select_columns_by_type(
    spark: SparkSession, folder: str, *data_types: DataType
) -> DataFrame:
    names = (field.name for field in schemas.RAW_RECORD if field.dataType in data_types)
    return map_raw_records(spark, folder).select("payload_id", "pos", *names)


def _load_validated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts.validate_payloads(Inputs(spark, folder).price_payloads)


def _load_accepted_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _load_validated_payloads(spark, folder).filter(
        col("outcome") == verdicts.ACCEPTED
    )


def _read_stored_rows(lake: Lake) -> DataFrame:
    return lake.prices.read().drop("payload_id")
