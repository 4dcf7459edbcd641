"""Builders for synthetic input rows, so tests only specify the values they care about."""

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook import schemas
from closebook.sources.inputs import Payloads

INPUT_SCHEMAS = {
    "raw_prices": schemas.RAW_PRICES,
    "price_payloads": schemas.PRICE_PAYLOADS,
    "index_payloads": schemas.INDEX_PAYLOADS,
    "ingest_ledger": schemas.LEDGER,
    "stock_extracts": schemas.STOCK_EXTRACTS,
    "run_logs": schemas.RUN_LOGS,
}


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_price(symbol, trade_date, close, run=None, **overrides) -> dict:
    """Build a raw equity price row. The run date defaults to the trade date."""
    run = run or trade_date
    return {
        "symbol": symbol,
        "series": "EQ",
        "trade_date": day(trade_date),
        "close_px": close,
        "ingested_at": at(f"{run}T13:30"),
        "run_id": f"run-{run}",
        "run_date": day(run),
        **overrides,
    }


def record(symbol, trade_date, close, **overrides) -> dict:
    """Build an equity record in the source feed's format."""
    return {
        "CH_SYMBOL": symbol,
        "CH_SERIES": "EQ",
        "CH_TIMESTAMP": trade_date,
        "CH_CLOSING_PRICE": close,
        **overrides,
    }


def make_price_payload(
    payload_id: int, run: str, symbol: str, body: list | str | None, **overrides
) -> dict:
    """Build a landed price payload. A list of records is serialised as a JSON body."""
    return {
        "payload_id": payload_id,
        "run_date": day(run),
        "requested_symbol": symbol,
        "run_id": f"run-{run}",
        "fetched_at": at(f"{run}T13:30").replace(microsecond=payload_id),
        "http_status": 200,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
        **overrides,
    }


def make_index_payload(
    payload_id: int, run: str, index_name: str, body: list | str | None, **overrides
) -> dict:
    """Build a landed index payload. A list of member symbols is serialised as a JSON body."""
    if isinstance(body, list):
        members = [{"priority": 0, "symbol": symbol} for symbol in body]
        body = json.dumps({"data": [{"priority": 1, "symbol": index_name}, *members]})
    return {
        "payload_id": payload_id,
        "run_date": day(run),
        "index_name": index_name,
        "fetched_at": at(f"{run}T13:30"),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_extract_lines(*lines: tuple) -> list[dict]:
    """Build extract rows with sequential IDs from (snapshot time, symbol, sector, ISIN) tuples."""
    return [
        {
            "row_id": row_id,
            "snapshot_at": at(snapshot_at),
            **dict(zip(("symbol", "sector", "isin"), values, strict=False)),
        }
        for row_id, (snapshot_at, *values) in enumerate(lines)
    ]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_PRICES, rows)


def make_payloads(
    spark: SparkSession, index_rows: Iterable[dict], price_rows: Iterable[dict]
) -> Payloads:
    return Payloads(
        make_df(spark, schemas.INDEX_PAYLOADS, index_rows),
        make_df(spark, schemas.PRICE_PAYLOADS, price_rows),
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def list_parquet_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Temporarily corrupt Parquet files, preserving size and mtime so only a read detects it."""

    def overwrite(path: Path, content: bytes) -> None:
        mtime_ns = path.stat().st_mtime_ns
        path.write_bytes(content)
        os.utime(path, ns=(mtime_ns, mtime_ns))

    originals = {
        path: path.read_bytes()
        for root in folders
        for path in Path(root).rglob("*.parquet")
    }
    assert originals
    for path, content in originals.items():
        overwrite(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            overwrite(path, content)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
