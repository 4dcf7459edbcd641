"""Update strategies for the fact table: full rebuild, incremental append and restatement."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, last_day, lit, struct
from pyspark.sql.types import ArrayType

from closebook import schemas
from closebook.functions.dates import year_and_month
from closebook.operators.merge import get_high_water_mark, overwrite_by_key
from closebook.operators.sieve import bloom_semi_join
from closebook.plans import increments
from closebook.plans.builds import build_daily_fact_by_month
from closebook.plans.increments import PRICE_COLUMNS, SYMBOL_MONTH
from closebook.plans.prices import (
    PRICE_KEY,
    VERSION,
    get_current_prices,
    get_equity_versions,
)
from closebook.schemas import LONG, STRING, schema
from closebook.session import checkpoint_rows
from closebook.sources.files import get_partition_versions
from closebook.sources.literals import create_local_df
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write, write_atomically
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.summary import get_latest_rows_per_symbol

_MONTHS_BY_SYMBOL_SCHEMA = schema(symbol=STRING, months=ArrayType(schemas.MONTH))
_PARTITION_VERSIONS_SCHEMA = schema(folder=STRING, version=LONG)

_log = logging.getLogger(__name__)


def get_latest_price_date(fact: Table) -> date | None:
    """Return the fact table's high-water mark, or None if empty. Reads only the latest month."""
    return (
        get_high_water_mark(fact.read([fact.last_folder()]), "price_date")
        if fact.exists()
        else None
    )


def read_fact_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with each row's source lake folder and original source symbol."""
    version_key = struct("price_date", *VERSION).alias("version")
    source_folders = (
        get_equity_versions(warehouse.raw.read())
        .groupBy(version_key)
        .agg(F.max("folder_symbol").alias("folder_symbol"))
    )
    return (
        warehouse.fact.read()
        .select("*", version_key)
        .join(source_folders, "version", "left")
        .selectExpr(
            *schemas.FACT.names,
            "run_date",
            "folder_symbol",
            "sent_symbol AS file_symbol",
        )
    )


def rebuild_fact(fact: Table, raw: DataFrame) -> None:
    """Overwrite the fact table with a full rebuild."""
    fact.as_distributed().overwrite(build_daily_fact_by_month(raw))


def reprocess_fact(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Rebuild the fact table and return its drift from the old one, committing both atomically."""
    fact = warehouse.fact.as_distributed()
    drift_table = warehouse.fact_drift
    fact.recover()
    rebuilt = checkpoint_rows(build_daily_fact_by_month(warehouse.raw_prices()))
    drift = increments.fact_drift(fact.read(), rebuilt).withColumn(
        "found_at", lit(as_of)
    )
    write_atomically(
        [
            Write(fact, WriteMode.OVERWRITE, rebuilt),
            Write(drift_table, WriteMode.APPEND, drift),
        ]
    )
    return drift_table.read().filter(col("found_at") == as_of).drop("found_at")


def extend_fact(fact: Table, raw: DataFrame) -> None:
    """Append prices dated after the high-water mark, or run a full build if the table is empty.

    Existing rows never change, so late and corrected prices are skipped. Use ``restate_fact`` to
    apply them.
    """
    fact.recover()
    write_atomically([_build_append_write(fact, raw, lit(0), step_count=1)])


def extend_fact_with(warehouse: Warehouse, new_rows: DataFrame) -> None:
    """Produce the result of ``extend_fact`` over the full raw history, given only the new rows.

    Previous closes come from each symbol's latest prior row, which is committed atomically with
    the fact table.
    """
    warehouse.fact.recover()
    raw = warehouse.newest_raw.read().unionByName(new_rows, allowMissingColumns=True)
    write_atomically(
        [
            _build_append_write(warehouse.fact, raw, lit(0), step_count=1),
            Write(
                warehouse.newest_raw,
                WriteMode.OVERWRITE,
                get_latest_rows_per_symbol(raw),
            ),
        ]
    )


def extend_fact_run_by_run(
    fact: Table, raw: DataFrame, step: Column, step_count: int
) -> None:
    """Produce the result of several consecutive ``extend_fact`` runs in a single pass.

    ``step`` is the zero-based index of the first run in which a raw row is available.
    """
    fact.recover()
    write_atomically([_build_append_write(fact, raw, step, step_count)])


def restate_fact(fact: Table, raw_arrivals: DataFrame) -> DataFrame:
    """Upsert raw rows of any date, rewriting only the month partitions that change.

    The upsert is idempotent and independent of arrival order. Returns the ``change_type`` of each
    symbol and date that was written.
    """
    fact.recover()
    if not fact.exists():
        rebuild_fact(fact, raw_arrivals)
        return fact.read().select(*PRICE_KEY, lit("inserted").alias("change_type"))
    fact.require_stored_schema(schemas.VERSIONED_FACT)
    updates = get_current_prices(raw_arrivals).select(*PRICE_COLUMNS)
    updates = checkpoint_rows(updates.withColumns(year_and_month("price_date")))
    changes = checkpoint_rows(
        increments.build_restated_rows(_read_neighbouring_rows(fact, updates), updates)
    )
    overwrite_by_key(fact, changes.drop("change_type"), PRICE_KEY)
    return changes.select(*PRICE_KEY, "change_type")


def _build_append_write(
    fact: Table, raw: DataFrame, step: Column, step_count: int
) -> Write:
    """Build an append of rows past the high-water mark. All are new, so no file is rewritten."""
    fact.require_stored_schema(schemas.VERSIONED_FACT)
    high_water_mark = get_latest_price_date(fact)
    _log.info("extending %s beyond its high-water mark %s", fact.name, high_water_mark)
    if high_water_mark is None and step_count == 1:
        return Write(
            fact.as_distributed(), WriteMode.APPEND, build_daily_fact_by_month(raw)
        )
    high_water_marks = increments.compute_high_water_marks(
        raw, high_water_mark, step, step_count
    )
    return Write(
        fact,
        WriteMode.APPEND,
        increments.build_incremental_fact_rows(raw, high_water_marks, step),
    )


def _read_neighbouring_rows(fact: Table, updates: DataFrame) -> DataFrame:
    """Read each symbol's existing rows in the months of its updates and of their adjacent rows."""
    existing_rows = fact.read_partitions_of(updates)
    has_later_month = last_day("last_arrival") < get_latest_price_date(fact)
    months = checkpoint_rows(
        increments.get_affected_months(updates, existing_rows).withColumn(
            "looks_ahead", col("looks_ahead") & has_later_month
        )
    )
    if not months.filter("looks_back OR looks_ahead").isEmpty():
        months = checkpoint_rows(
            increments.with_neighbouring_months(months, _get_months_by_symbol(fact))
        )
    counts_by_partition = fact.rows_per_folder(months)
    return bloom_semi_join(
        fact.read(counts_by_partition),
        months,
        SYMBOL_MONTH,
        sum(counts_by_partition.values()),
    )


def _get_months_by_symbol(fact: Table) -> DataFrame:
    """Return the ``months`` in which each ``symbol`` appears in the fact table.

    The result is persisted as an index alongside the fact table. Only partitions that changed
    since the last call are read.
    """
    index_table = Table(
        fact.spark, fact.root, f"{fact.name}_months", _MONTHS_BY_SYMBOL_SCHEMA
    )
    versions_table = Table(
        fact.spark, fact.root, f"{fact.name}_months_seen", _PARTITION_VERSIONS_SCHEMA
    )
    versions = get_partition_versions(fact)
    unchanged_partitions = [
        p
        for p, version in versions_table.read().collect()
        if versions.get(p) == version
    ]
    indexed_months = index_table.read().select("symbol", inline("months"))
    months = (
        indexed_months.filter(fact.partition_folder().isin(unchanged_partitions))
        .unionByName(
            fact.read(versions.keys() - unchanged_partitions).select(*SYMBOL_MONTH)
        )
        .groupBy("symbol")
        .agg(collect_set(struct(*schemas.MONTH.names)).alias("months"))
    )
    versions_df = create_local_df(
        fact.spark, versions_table.schema, versions.items()
    ).coalesce(1)
    write_atomically(
        [
            Write(index_table, WriteMode.OVERWRITE, months),
            Write(versions_table, WriteMode.OVERWRITE, versions_df),
        ]
    )
    return index_table.read()
