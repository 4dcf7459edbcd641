"""End-to-end warehouse jobs that run against a folder of input tables.

Each query writes to a new scratch warehouse and reads its result back from there, so it
demonstrates a job's effect without modifying any live table.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    when,
)

from closebook import schemas
from closebook.functions.dates import scheduled_time, year_and_month
from closebook.ingest.job import ingest
from closebook.ingest.lake import Lake
from closebook.operators.merge import classify_merge_actions, upsert
from closebook.plans.prices import (
    PRICE_KEY,
    get_current_prices,
    select_published_columns,
)
from closebook.plans.queries import BUILD_ID, BUILT_AT
from closebook.plans.stocks import get_name_changes, get_latest_extract
from closebook.session import checkpoint_rows, create_scratch_dir, run_concurrently
from closebook.sources.files import compact, count_files_by_partition
from closebook.sources.inputs import Inputs
from closebook.sources.literals import create_local_df
from closebook.sources.tables import Table
from closebook.warehouse import models, views
from closebook.warehouse.fact import (
    extend_fact_with,
    rebuild_fact,
    reprocess_fact,
    restate_fact,
)
from closebook.warehouse.histories import Scd2History
from closebook.warehouse.layout import Warehouse, month_partitioned_table
from closebook.warehouse.loading import get_load_history, load_lake
from closebook.warehouse.refresh import IngestFailedError, Refresher
from closebook.warehouse.snapshots import snapshot_extracts

END_OF_JANUARY = date(2024, 1, 31)
END_OF_FEBRUARY = date(2024, 2, 29)
INCREMENTAL_RUNS = (END_OF_JANUARY, END_OF_FEBRUARY, date.max)
FIRST_LANDED_RUN = date(2024, 4, 1)
LAST_LANDED_RUN = date(2024, 4, 9)
FIRST_LOAD_AT = datetime(2024, 2, 29, 14, tzinfo=UTC)
FIRST_BUILD_AT = datetime(2024, 3, 1, tzinfo=UTC)

_STAGE_REPORT = schemas.schema(
    run_no=schemas.INT,
    run_date=schemas.DATE,
    stage=schemas.STRING,
    status=schemas.STRING,
    rows_after=schemas.LONG,
)


def fact_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after a full build, with one row per stock and trading day."""
    return select_published_columns(
        _build_warehouse_with_fact(spark, folder).fact.read()
    )


def cluster_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and date range of each monthly partition of the fact table."""
    fact = _build_warehouse_with_fact(spark, folder).fact
    file_path = (
        col("_metadata.file_path") if fact.exists() else lit(None).cast("string")
    )
    partition_cols = (
        regexp_extract(file_path, rf".*/{name}=(\d+)/", 1).cast("int").alias(name)
        for name in schemas.MONTH.names
    )
    return (
        fact.read()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )


def fact_incremental_merge(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = INCREMENTAL_RUNS
) -> DataFrame:
    """Return the fact table after incremental runs, each reading raw rows through its run date."""
    return select_published_columns(
        _build_incremental_warehouse(spark, folder, run_dates).fact.read()
    )


def reprocess_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild an incrementally maintained fact table and return the differences."""
    return reprocess_fact(
        _build_incremental_warehouse(spark, folder, INCREMENTAL_RUNS), BUILT_AT
    )


def restate_late_data(
    spark: SparkSession, folder: str, built_at: datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Return the fact table restated with late-arriving rows, with each row's change type."""
    warehouse = _warehouse(spark, folder)
    raw_df = warehouse.raw_prices()
    is_before_build = col("ingested_at") < built_at
    rebuild_fact(warehouse.fact, raw_df.filter(is_before_build))
    changes_df = restate_fact(warehouse.fact, raw_df.filter(~is_before_build))
    return (
        warehouse.fact.read()
        .join(changes_df, list(PRICE_KEY), "left")
        .select(*schemas.FACT.names, "change_type")
        .fillna("unchanged", "change_type")
    )


def merge_upsert(
    spark: SparkSession, folder: str, stored_through: date = END_OF_FEBRUARY
) -> DataFrame:
    """Upsert prices from runs after ``stored_through`` and label each row with its merge action."""
    schema = schemas.schema(schemas.PRICE, schemas.MONTH)
    table = month_partitioned_table(spark, create_scratch_dir(spark), "prices", schema)
    raw_df = Inputs(spark, folder).raw_prices
    is_stored = col("run_date") <= stored_through

    def build_prices(df: DataFrame) -> DataFrame:
        return (
            get_current_prices(df)
            .withColumns(year_and_month("price_date"))
            .select(*schema.names)
        )

    _, source_df = run_concurrently(
        spark,
        [
            lambda: table.overwrite(build_prices(raw_df.filter(is_stored))),
            lambda: checkpoint_rows(build_prices(raw_df.filter(~is_stored))),
        ],
    )
    actions_df = checkpoint_rows(
        classify_merge_actions(table.read(), source_df, PRICE_KEY)
    )
    upsert(table, source_df, PRICE_KEY)
    merged_df = table.read().select(*schemas.PRICE.names)
    return merged_df.join(actions_df, list(PRICE_KEY), "left").fillna(
        "kept", "merge_action"
    )


def dim_stock(
    spark: SparkSession, folder: str, built_at: datetime = BUILT_AT
) -> DataFrame:
    """Build the stock dimension, with one row per symbol ever staged."""
    warehouse = _warehouse(spark, folder)
    models.rebuild_dimension(warehouse, warehouse.raw_prices(), built_at)
    return warehouse.dimension.read()


def dim_stock_attributes(
    spark: SparkSession,
    folder: str,
    built_at: datetime = BUILT_AT,
    build_id: str = BUILD_ID,
) -> DataFrame:
    """Build the stock dimension with audit columns and attributes from the latest extract."""
    warehouse = _warehouse(spark, folder)
    extracts_df = Inputs(spark, folder).stock_extracts
    models.rebuild_described_dimension(warehouse, extracts_df, built_at, build_id)
    return warehouse.described_dimension.read()


def materialize_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models, publish them to the catalog and return the size of each layer."""
    database = _generate_database_name()
    models.build_models(_warehouse(spark, folder), database, BUILT_AT)
    return views.get_layer_sizes(spark, database)


def publish_lasting_views(
    spark: SparkSession, folder: str, published_through: date = END_OF_FEBRUARY
) -> DataFrame:
    """Publish the layers, load more rows and return per-symbol stats read from a new session."""
    (warehouse, lake), database = (
        _create_empty_warehouse_and_lake(spark),
        _generate_database_name(),
    )
    raw_df = Inputs(spark, folder).raw_prices
    is_first_batch = col("run_date") <= published_through
    lake.append(raw_df.filter(is_first_batch))
    load_lake(warehouse, lake)
    models.build_models(warehouse, database, BUILT_AT)
    lake.append(raw_df.filter(~is_first_batch))
    load_lake(warehouse, lake)
    return views.get_layer_stats_by_symbol(spark.newSession(), database)


def promote_lake_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging and curated layers and return the union of their main columns."""
    warehouse = _warehouse(spark, folder)
    models.promote_layers(warehouse)
    staging_df = warehouse.staging.read().withColumn("layer", lit("staging"))
    curated_df = warehouse.curated.read().withColumn("layer", lit("curated"))
    enriched_cols = ("prev_close_price", "daily_return_pct", "intraday_range")
    return staging_df.unionByName(curated_df, allowMissingColumns=True).select(
        "layer",
        *PRICE_KEY,
        "series",
        "close_price",
        "volume",
        *enriched_cols,
        "ingested_at",
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the check results of a full refresh, and whether they allow the snapshot."""
    gate = models.full_refresh(_warehouse(spark, folder), BUILT_AT)
    return gate.results.withColumn("snapshot_allowed", lit(gate.passed))


def gated_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock history after three refreshes, the second with quarantine disabled."""
    raw_df = Inputs(spark, folder).raw_prices
    root = create_scratch_dir(spark)
    refreshes = (
        (END_OF_JANUARY, END_OF_JANUARY, True),
        (END_OF_FEBRUARY, END_OF_FEBRUARY, False),
        (FIRST_LANDED_RUN, date.max, True),
    )
    for run_date, loaded_through, quarantine in refreshes:
        warehouse = Warehouse(
            spark, root, raw_df.filter(col("run_date") <= loaded_through)
        )
        models.full_refresh(warehouse, scheduled_time(run_date), quarantine=quarantine)
    return warehouse.history.read().drop("record_loaded_at", "scd_id", "updated_at")


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD2 history from the earlier extracts, then merge in the latest extract."""
    warehouse = _warehouse(spark, folder)
    extracts_df = Inputs(spark, folder).stock_extracts
    return _merge_in_two_steps(warehouse.classification_history, extracts_df)


def company_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company name history, with each version's previous name and end reason."""
    warehouse = _warehouse(spark, folder)
    extracts_df = Inputs(spark, folder).stock_extracts
    return get_name_changes(_merge_in_two_steps(warehouse.name_history, extracts_df))


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize three loads by run date, with new files landing between the first and second."""
    warehouse, lake, load_ids = _load_in_two_deliveries(spark, folder)
    load_ids.append(load_lake(warehouse, lake))
    rows_per_load = (
        F.sum(when(col("load_id") == load_id, col("rows")).otherwise(0)).alias(
            f"rows_{ordinal}"
        )
        for ordinal, load_id in zip(("first", "second", "third"), load_ids, strict=True)
    )
    return (
        get_load_history(warehouse)
        .groupBy("run_date")
        .agg(
            *rows_per_load,
            F.sum("rows").alias("rows_total"),
            F.sum("volume").alias("volume_total"),
            F.sum("files").alias("files_loaded"),
        )
    )


def load_new_files_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows added by a second load of the lake, which picks up only new files."""
    warehouse, _, load_ids = _load_in_two_deliveries(spark, folder)
    added_df = warehouse.raw.read().filter(col("load_id") == load_ids[-1])
    return added_df.select(*schemas.RAW_PRICES.names)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file and row counts for a single load of the whole lake."""
    warehouse, lake = _create_empty_warehouse_and_lake(spark)
    lake.append(Inputs(spark, folder).raw_prices)
    load_lake(warehouse, lake)
    totals = (F.sum(name).alias(f"{name}_loaded") for name in ("files", "rows"))
    return get_load_history(warehouse).agg(*totals).fillna(0)


def compact_lake(
    spark: SparkSession, folder: str, files_per_partition: int = 3
) -> DataFrame:
    """Write the lake as small files, compact it and return row and file counts per partition."""
    _, lake = _create_empty_warehouse_and_lake(spark)
    _write_in_fragments(lake, Inputs(spark, folder).raw_prices, files_per_partition)
    files_before_df = checkpoint_rows(
        count_files_by_partition(lake).selectExpr("run_date", "files AS files_before")
    )
    compact(lake)
    return (
        lake.read()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.sum("volume").alias("volume_total"),
        )
        .join(files_before_df, "run_date")
        .join(
            count_files_by_partition(lake).selectExpr(
                "run_date", "files AS files_after"
            ),
            "run_date",
        )
    )


def daily_refresh(
    spark: SparkSession, folder: str, run_date: date = FIRST_LANDED_RUN
) -> DataFrame:
    """Run the daily job end to end for one run date and return the fact table."""
    refresher = _refresher(spark, folder)
    _run_refresh_stages(refresher, run_date)
    return select_published_columns(refresher.warehouse.fact.read())


def refresh_stop_on_failure(
    spark: SparkSession, folder: str, unknown_index: str = "NO SUCH INDEX"
) -> DataFrame:
    """Return stage statuses and row counts for three refreshes, the second for an unknown index."""
    root = create_scratch_dir(spark)
    next_day = FIRST_LANDED_RUN + timedelta(days=1)
    lake = Lake(spark, f"{root}/lake")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    base_refresher = Refresher(Inputs(spark, folder).payloads, lake, warehouse)
    tables = (
        lake.prices,
        warehouse.raw,
        warehouse.fact,
        warehouse.check_results,
        warehouse.history,
    )

    def run_refresh(run_no: int, refresher: Refresher, run_date: date) -> list[tuple]:
        stages = _run_refresh_stages(refresher, run_date).items()
        counts = run_concurrently(spark, [table.read().count for table in tables])
        return [
            (run_no, run_date, *stage, count)
            for stage, count in zip(stages, counts, strict=True)
        ]

    rows = run_refresh(1, base_refresher, FIRST_LANDED_RUN)
    ingest(lake, base_refresher.payloads, [next_day])
    rows += run_refresh(2, replace(base_refresher, index_name=unknown_index), next_day)
    rows += run_refresh(3, base_refresher, next_day)
    return create_local_df(spark, _STAGE_REPORT, rows)


def backfill(
    spark: SparkSession,
    folder: str,
    start: date = FIRST_LANDED_RUN,
    end: date = LAST_LANDED_RUN,
) -> DataFrame:
    """Backfill the weekdays in a range of run dates and return the fact table."""
    refresher = _refresher(spark, folder)
    refresher.backfill(start, end, scheduled_time)
    return select_published_columns(refresher.warehouse.fact.read())


def rerun_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun all landed dates, applying corrections and late prices, and return the fact table."""
    refresher = _refresher(spark, folder)
    refresher.rerun(date.min, date.max, scheduled_time(LAST_LANDED_RUN))
    return select_published_columns(refresher.warehouse.fact.read())


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(
        spark, create_scratch_dir(spark), Inputs(spark, folder).path("raw_prices")
    )


def _generate_database_name() -> str:
    return f"closebook_{uuid.uuid4().hex}"


def _build_incremental_warehouse(
    spark: SparkSession, folder: str, run_dates: Sequence[date]
) -> Warehouse:
    warehouse = _warehouse(spark, folder)
    is_new = lit(True)
    for run_date in run_dates:
        is_loaded = col("run_date") <= run_date
        extend_fact_with(warehouse, warehouse.earlier_raw.filter(is_new & is_loaded))
        is_new = ~is_loaded
    return warehouse


def _merge_in_two_steps(history: Scd2History, extracts_df: DataFrame) -> DataFrame:
    is_earlier = col("snapshot_at") < extracts_df.agg(F.max("snapshot_at")).scalar()
    snapshot_extracts(history, extracts_df.filter(is_earlier))
    snapshot_extracts(history, get_latest_extract(extracts_df))
    return history.read()


def _run_refresh_stages(refresher: Refresher, run_date: date) -> dict[str, str]:
    try:
        return refresher.refresh(run_date, scheduled_time(run_date)).stages
    except IngestFailedError as error:
        return error.stages


def _build_warehouse_with_fact(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = _warehouse(spark, folder)
    rebuild_fact(warehouse.fact, warehouse.raw_prices())
    return warehouse


def _refresher(spark: SparkSession, folder: str) -> Refresher:
    lake = Lake(spark, create_scratch_dir(spark))
    return Refresher(
        Inputs(spark, folder).payloads, lake, _build_warehouse_with_fact(spark, folder)
    )


def _create_empty_warehouse_and_lake(spark: SparkSession) -> tuple[Warehouse, Table]:
    root = create_scratch_dir(spark)
    return Warehouse(spark, root), Table(
        spark, root, "lake", schemas.RAW_PRICES, ["run_date"]
    )


def _write_in_fragments(lake: Table, df: DataFrame, files_per_partition: int) -> None:
    """Split each partition across several files to simulate frequent small loads."""
    fragments_root = lake.root_location / f"{lake.name}_fragments"
    sorted_df = df.hint("rebalance", "run_date").sortWithinPartitions("run_date")
    fragmented_df = sorted_df.withColumn(
        "fragment", pmod(monotonically_increasing_id(), files_per_partition)
    )
    fragmented_df.write.partitionBy("fragment", "run_date").parquet(str(fragments_root))
    for index, fragment_dir in enumerate(fragments_root.children()):
        for folder in fragment_dir.children():
            for file in folder.children():
                file.merge_into(lake.location / f"{folder.name}/{index}-{file.name}")


def _load_in_two_deliveries(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, Table, list[str]]:
    warehouse, lake = _create_empty_warehouse_and_lake(spark)
    raw_df = Inputs(spark, folder).raw_prices
    is_first_batch = col("ingested_at") < FIRST_LOAD_AT
    load_ids = []
    for batch_filter in (is_first_batch, ~is_first_batch):
        lake.append(raw_df.filter(batch_filter))
        load_ids.append(load_lake(warehouse, lake))
    return warehouse, lake, load_ids
