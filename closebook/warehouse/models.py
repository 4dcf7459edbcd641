"""Jobs that build the stored models from the full raw table."""

from datetime import datetime

from pyspark.sql import DataFrame

from closebook.functions.dates import year_and_month
from closebook.plans import prices, stocks
from closebook.plans.builds import build_daily_fact_by_month
from closebook.quality.suite import get_valid_rows
from closebook.session import run_concurrently
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Write, write_atomically
from closebook.warehouse.fact import extend_fact
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.snapshots import Gate, snapshot_if_checks_pass
from closebook.warehouse.summary import build_quarantine_write
from closebook.warehouse.views import publish


def rebuild_dimension(warehouse: Warehouse, raw: DataFrame, built_at: datetime) -> None:
    """Rebuild and overwrite the stock dimension."""
    warehouse.dimension.overwrite(stocks.build_stock_dimension(raw, built_at))


def rebuild_described_dimension(
    warehouse: Warehouse, extracts: DataFrame, built_at: datetime, build_id: str
) -> None:
    """Rebuild and overwrite the dimension enriched with attributes from the latest extract."""
    warehouse.raw.recover()
    warehouse.described_dimension.overwrite(
        stocks.described_dimension(warehouse.raw_prices(), extracts, built_at, build_id)
    )


def full_refresh(
    warehouse: Warehouse, as_of: datetime, *, quarantine: bool = False
) -> Gate:
    """Rebuild the fact and dimension tables from all raw rows, and snapshot if the checks pass.

    With ``quarantine``, rows that fail a check are quarantined and excluded from the models and
    the checks, so a few invalid rows do not block the quality gate.
    """
    warehouse.raw.recover()
    raw, writes = warehouse.raw_prices(), []
    if quarantine:
        writes.append(build_quarantine_write(warehouse, raw, as_of))
        raw = get_valid_rows(raw)
    writes.append(
        Write(
            warehouse.fact.as_distributed(),
            WriteMode.OVERWRITE,
            build_daily_fact_by_month(raw),
        )
    )
    writes.append(
        Write(
            warehouse.dimension,
            WriteMode.OVERWRITE,
            stocks.build_stock_dimension(raw, as_of),
        )
    )
    write_atomically(writes)
    return snapshot_if_checks_pass(warehouse, raw, as_of)


def promote_layers(warehouse: Warehouse) -> None:
    """Write deduplicated prices to staging, then enriched equity prices to the curated layer."""
    warehouse.raw.recover()
    staged = prices.deduplicate_by_series(warehouse.raw_prices())
    warehouse.staging.overwrite(staged.withColumns(year_and_month("price_date")))
    warehouse.curated.overwrite(
        prices.enriched_prices(prices.filter_equity_series(warehouse.staging.read()))
    )


def build_models(warehouse: Warehouse, database: str, built_at: datetime) -> None:
    """Append to the fact table, rebuild the dimension, and publish every layer in ``database``."""
    warehouse.raw.recover()
    raw = warehouse.raw_prices()
    run_concurrently(
        warehouse.spark,
        [
            lambda: extend_fact(warehouse.fact, raw),
            lambda: rebuild_dimension(warehouse, raw, built_at),
        ],
    )
    publish(warehouse, database)
