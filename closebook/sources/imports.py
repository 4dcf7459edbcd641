"""Import the output of a fetcher that writes one small file per request.

Source files are never modified. Names in paths may be literal or percent-encoded.
"""

from collections.abc import Callable
from datetime import date
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    replace,
    timestamp_micros,
    try_url_decode,
    url_decode,
    when,
)

from closebook import schemas
from closebook.sources.files import FileSelection
from closebook.sources.literals import create_empty_df
from closebook.sources.publishing import WriteMode
from closebook.sources.small_files import SmallFileReader, parse_parquet_files
from closebook.sources.tables import Table, Write, write_atomically

# Maps raw columns that were given safer names to their source names in per-symbol price files.
PLAIN_NAMES = {
    "trade_date": "date",
    "open_px": "open",
    "high_px": "high",
    "low_px": "low",
    "close_px": "close",
    "high_52w": "52w_high",
    "low_52w": "52w_low",
    "turnover": "value",
}


def import_responses(
    spark: SparkSession, source_dir: str, inputs_dir: str, run_id: str
) -> None:
    """Append the responses under ``source_dir`` to the two payload tables in ``inputs_dir``.

    Responses are stored as ``<payload id>.json`` in ``indexes/run_date=<date>/index=<name>/`` and
    ``prices/run_date=<date>/symbol=<s>/``. After the ID, a file name may specify
    ``;fetched_at=<microseconds>``, ``;http_status=<code or empty>`` and ``;run_id=<id>``. These
    default to the file's modification time, 200 and ``run_id``. Bodies are stored in full even if
    malformed, so that ingestion can quarantine them. Existing payload IDs are skipped.
    """
    feeds = {
        "indexes": ("index_payloads", schemas.INDEX_PAYLOADS),
        "prices": ("price_payloads", schemas.PRICE_PAYLOADS),
    }
    column_exprs = {
        "payload_id": _extract_path_part(
            r"/(-?\d+)(?:;[^/]*)?\.json$", "a payload id"
        ).cast("long"),
        "run_date": _required_partition_value("run_date").cast("date"),
        "index_name": _required_partition_value("index"),
        "requested_symbol": _required_partition_value("symbol"),
        "run_id": _optional_partition_value("run_id", lambda text: text, lit(run_id)),
        "fetched_at": _optional_partition_value(
            "fetched_at",
            lambda text: timestamp_micros(text.cast("long")),
            col("file_modification_time"),
        ),
        "http_status": _optional_partition_value(
            "http_status", lambda text: text.try_cast("int"), lit(HTTPStatus.OK.value)
        ),
        "body": make_valid_utf8(col("content").cast("string")),
    }
    writes = []
    for feed, (table_name, table_schema) in feeds.items():
        table = Table(spark, inputs_dir, f"{table_name}.parquet", table_schema)
        table.recover()
        df = None if table.exists() else create_empty_df(spark, table_schema)
        reader = SmallFileReader(spark, f"{source_dir}/{feed}", ".json")
        files = reader.listing().withColumn("payload_id", column_exprs["payload_id"])
        new_files = FileSelection(
            files.join(table.read().hint("merge"), "payload_id", "left_anti")
        )
        if new_files.count:
            df = (
                reader.contents(new_files)
                .withColumns(column_exprs)
                .select(*table_schema.names)
            )
        if df is not None:
            writes.append(Write(table, WriteMode.APPEND, df.hint("rebalance")))
    if writes:
        write_atomically(writes)


class SymbolLake:
    """Reader for raw price Parquet files under ``price_date=<run date>/symbol=<requested symbol>``.

    If ``run_date`` is given, only that date's partition is read.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: date | None = None):
        source_dir = f"{root}/price_date={run_date}" if run_date else root
        self._files = SmallFileReader(spark, source_dir, levels=1 if run_date else 2)
        self._run_date = (
            _required_partition_value("price_date").cast("date").alias("run_date")
        )

    def files(self) -> DataFrame:
        """List each file's identity columns and run date."""
        return self._files.listing().select("*", self._run_date)

    def rows_of(self, files: FileSelection) -> DataFrame:
        """Read raw prices from the selected files. ``symbol`` comes from the row, not the path.

        Partition values are decoded once per file. A file outside a symbol partition fails the job
        if it has any rows.
        """
        source_names = {
            name: PLAIN_NAMES.get(name, name) for name in schemas.RAW_RECORD.names
        }
        file_schema = schemas.schema(
            **{source_names[f.name]: f.dataType for f in schemas.RAW_RECORD}
        )
        symbol = _required_partition_value("symbol")
        in_symbol_dir = col("file_path").rlike("/symbol=[^/]*/")
        file_contents = self._files.contents(files).select(
            "file_path",
            "content",
            self._run_date,
            when(in_symbol_dir, symbol).alias("folder_symbol"),
        )
        return parse_parquet_files(file_contents, file_schema).select(
            *(
                col(f"`{source_name}`").alias(name)
                for name, source_name in source_names.items()
            ),
            "run_date",
            coalesce("folder_symbol", symbol).alias("folder_symbol"),
        )


def _required_partition_value(key: str) -> Column:
    return _extract_path_part(f".*/{key}=([^/]*)/", f"a folder {key}=")


def _optional_partition_value(
    key: str, parse: Callable[[Column], Column], default: Column
) -> Column:
    pattern = rf";{key}=([^;/]*)[^/]*\.json$"
    value = parse(_unescape_path_part(regexp_extract("file_path", pattern, 1)))
    return when(col("file_path").rlike(pattern), value).otherwise(default)


def _extract_path_part(pattern: str, description: str) -> Column:
    """Extract and decode part of ``file_path``, failing the job if ``pattern`` does not match."""
    part = _unescape_path_part(regexp_extract("file_path", pattern, 1))
    error_message = concat("file_path", lit(f" lacks {description}"))
    return when(col("file_path").rlike(pattern), part).otherwise(
        raise_error(error_message)
    )


def _unescape_path_part(part: Column) -> Column:
    """Decode Spark's URI encoding, then any percent-encoding in the name itself."""
    name = url_decode(replace(part, lit("+"), lit("%2B")))
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
