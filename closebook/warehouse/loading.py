"""Exactly-once loading of lake files into the raw table.

A load's rows and its file manifest are committed atomically. A load that fails, for instance on
a file with a column type mismatch, writes neither. Lake files are never modified.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from closebook import schemas
from closebook.functions.dates import on_run_dates
from closebook.sources.files import (
    FILE_IDENTITY,
    FileSelection,
    get_compaction_log,
    list_data_files,
    file_identity_columns,
    file_name,
)
from closebook.sources.imports import SymbolLake
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write, write_atomically
from closebook.warehouse.fact import rebuild_fact
from closebook.warehouse.layout import Warehouse

_FILE_IDENTITY_KEY = [*FILE_IDENTITY.names, "run_date"]
_FILE_NAME_KEY = ["run_date", "file_name"]

_log = logging.getLogger(__name__)


def load_lake(
    warehouse: Warehouse, lake: Table, run_dates: Sequence[date] | None = None
) -> str:
    """Load new files from the given run date partitions (default: all) and return the load ID."""
    warehouse.raw.recover()
    return load_files(
        warehouse, lake, list_data_files(lake, lake.folders_for(run_dates))
    )


def load_files(warehouse: Warehouse, lake: Table, candidate_files: DataFrame) -> str:
    """Append the rows of any ``candidate_files`` not yet loaded and return the load ID.

    Rows are copied without a shuffle, since the lake is already partitioned by run date. Files
    compacted from loaded files count as loaded and are not read. If a loaded file is missing for
    any other reason, its partition was rewritten and the new files contain duplicate rows. From
    those files, only rows missing from the raw table are appended.
    """
    load_id = str(uuid.uuid4())
    loaded_files = warehouse.loaded_files.read().select(*_FILE_IDENTITY_KEY)
    if get_compaction_log(lake).exists():
        loaded_files = _resolve_compacted_files(lake, loaded_files)
    new_files = FileSelection(
        candidate_files.select(*_FILE_IDENTITY_KEY).join(
            loaded_files, _FILE_IDENTITY_KEY, "left_anti"
        )
    )
    _log.info("load %s found %d new files", load_id, new_files.count)
    if not new_files.count:
        return load_id

    run_dates = _collect_run_dates(new_files.files)
    scanned_rows = lake.scan(lake.folders_for(run_dates)).select(
        "*", *file_identity_columns()
    )
    new_rows = new_files.rows_in(scanned_rows).selectExpr(*schemas.RAW_PRICES.names)
    if rewritten_dates := _find_rewritten_dates(
        lake, loaded_files.filter(on_run_dates(run_dates))
    ):
        is_rewritten = on_run_dates(rewritten_dates)
        existing_rows = warehouse.raw.read(
            warehouse.raw.folders_for(rewritten_dates)
        ).select(*new_rows.columns)
        new_rows = new_rows.filter(~is_rewritten).unionByName(
            new_rows.filter(is_rewritten).exceptAll(existing_rows)
        )
    rows = new_rows.withColumn("folder_symbol", lit(None).cast("string"))
    _publish_load(
        warehouse, warehouse.raw.as_distributed(), rows, new_files.files, load_id
    )
    return load_id


def import_lake(warehouse: Warehouse, root: str, run_date: date | None = None) -> str:
    """Load new files from a lake partitioned by run date and symbol, and rebuild the fact table.

    Every row is loaded, with the run date and ``folder_symbol`` of its partition. Returns the
    load ID.
    """
    warehouse.raw.recover()
    load_id = str(uuid.uuid4())
    lake = SymbolLake(warehouse.spark, root, run_date)
    new_files = FileSelection(
        lake.files().join(
            warehouse.loaded_files.read(), _FILE_IDENTITY_KEY, "left_anti"
        )
    )
    _log.info("load %s found %d new files", load_id, new_files.count)
    if new_files.count:
        _publish_load(
            warehouse, warehouse.raw, lake.rows_of(new_files), new_files.files, load_id
        )
    rebuild_fact(warehouse.fact, warehouse.raw_prices())
    return load_id


def get_load_history(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    """Return file count, row count and volume per load and run date, optionally for one load."""
    keys = ["load_id", "run_date"]
    files = warehouse.loaded_files.read()
    partitions = None
    if load_id:
        files = files.filter(col("load_id") == load_id)
        partitions = warehouse.raw.folders_for(_collect_run_dates(files))
    row_stats = (
        warehouse.raw.read(partitions)
        .groupBy(*keys)
        .agg(count("*").alias("rows"), F.sum("volume").alias("volume"))
    )
    file_counts = files.groupBy(*keys).agg(count("*").alias("files"))
    return file_counts.join(row_stats, keys, "left").fillna(0, "rows")


def _publish_load(
    warehouse: Warehouse,
    raw_table: Table,
    rows: DataFrame,
    files: DataFrame,
    load_id: str,
) -> None:
    load_id_col = lit(load_id)
    write_atomically(
        [
            Write(raw_table, WriteMode.APPEND, rows.withColumn("load_id", load_id_col)),
            Write(
                warehouse.loaded_files,
                WriteMode.APPEND,
                files.withColumn("load_id", load_id_col),
            ),
        ]
    )


def _resolve_compacted_files(lake: Table, loaded_files: DataFrame) -> DataFrame:
    """Replace compaction inputs in ``loaded_files`` with the files they were compacted into.

    Applies only to run dates whose compaction inputs were all loaded. An output that no longer
    exists is returned with a null identity, so it counts as missing.
    """
    compaction_log = get_compaction_log(lake).read().select("*", file_name())
    outputs = compaction_log.filter("is_output").select(*_FILE_NAME_KEY)
    inputs = compaction_log.filter("NOT is_output")
    unloaded_inputs = inputs.join(outputs, _FILE_NAME_KEY, "left_anti").join(
        loaded_files, _FILE_IDENTITY_KEY, "left_anti"
    )
    is_fully_loaded = ~on_run_dates(_collect_run_dates(unloaded_inputs))
    final_outputs = outputs.filter(is_fully_loaded).join(
        inputs, _FILE_NAME_KEY, "left_anti"
    )
    existing_files = list_data_files(
        lake, lake.folders_for(_collect_run_dates(final_outputs))
    ).select("*", file_name())
    resolved_outputs = final_outputs.join(existing_files, _FILE_NAME_KEY, "left")
    retained_files = loaded_files.join(
        inputs.filter(is_fully_loaded), _FILE_IDENTITY_KEY, "left_anti"
    )
    return retained_files.unionByName(resolved_outputs.select(*_FILE_IDENTITY_KEY))


def _find_rewritten_dates(lake: Table, loaded_files: DataFrame) -> list[date]:
    """Return the run dates of any ``loaded_files`` that no longer exist in the lake."""
    if not (loaded_dates := _collect_run_dates(loaded_files)):
        return []
    return _collect_run_dates(
        loaded_files.join(
            list_data_files(lake, lake.folders_for(loaded_dates)),
            _FILE_IDENTITY_KEY,
            "left_anti",
        )
    )


def _collect_run_dates(files: DataFrame) -> list[date]:
    return [row.run_date for row in files.select("run_date").distinct().collect()]
