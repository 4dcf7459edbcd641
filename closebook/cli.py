"""CLI for running jobs from a scheduler. Reports are JSON lines; exit code 1 indicates failure."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from closebook.catalog import named_queries
from closebook.ingest.job import IngestRun, ingest
from closebook.ingest.lake import Lake
from closebook.quality.suite import check_raw_freshness
from closebook.schemas import STRING, schema
from closebook.session import build_session, checkpoint_rows, create_small_state_session
from closebook.sources.files import compact, list_superseded_writes
from closebook.sources.imports import import_responses
from closebook.sources.inputs import Inputs
from closebook.sources.literals import create_local_df
from closebook.sources.locations import Location
from closebook.sources.tables import Table
from closebook.streaming.landing import LandingInputs
from closebook.streaming.monitors import FetchHealth, Incidents, UnansweredListings
from closebook.streaming.prices import (
    PriceBoard,
    ingest_continuously,
    load_continuously,
    restate_continuously,
)
from closebook.streaming.sinks import process_available
from closebook.streaming.stocks import StockChangeFeed
from closebook.warehouse import models, views
from closebook.warehouse.fact import reprocess_fact
from closebook.warehouse.layout import Warehouse
from closebook.warehouse.loading import import_lake, get_load_history, load_lake
from closebook.warehouse.refresh import IngestFailedError, Refresher, Report
from closebook.warehouse.snapshots import Gate, snapshot_extracts
from closebook.warehouse.summary import invalidate_summary

STREAMS = (
    "ingest",
    "load",
    "fact",
    "board",
    "changes",
    "health",
    "unanswered",
    "incidents",
)

_ADOPTION_SCHEMA = schema(folder=STRING)


class Commands:
    """CLI command handlers, one method per command. Each returns True on success."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._now = datetime.now(UTC)

    def adopt(self) -> bool:
        """Register an existing raw table and ledger as this root's baseline, without copying."""
        folder = Location.of(self._spark, self._options.inputs)
        for table in ("raw_prices", "ingest_ledger"):
            if not (folder / f"{table}.parquet").exists():
                raise FileNotFoundError(f"{folder} has no {table}.parquet")
        self._adoption().overwrite(
            create_local_df(self._spark, _ADOPTION_SCHEMA, [[str(folder)]])
        )
        invalidate_summary(self._warehouse())
        return True

    def import_responses(self) -> bool:
        """Import responses saved as individual JSON files into the payload tables."""
        run_id = self._spark.sparkContext.applicationId
        import_responses(
            self._spark, self._options.folder, self._options.inputs, run_id
        )
        return True

    def import_lake(self) -> bool:
        """Load a lake partitioned by run date and symbol, and rebuild the fact table."""
        warehouse = self._warehouse()
        load_id = import_lake(warehouse, self._options.folder, self._options.run_date)
        _print_json_rows(get_load_history(warehouse, load_id))
        return True

    def ingest(self) -> bool:
        """Ingest one run date's payloads into the lake."""
        options = self._options
        run = ingest(
            self._lake(),
            self._inputs().payloads,
            [options.run_date or self._now.date()],
            options.index,
            force=options.force,
            dry_run=options.dry_run,
        )
        return _report_ingest(run)

    def load(self) -> bool:
        """Append new lake files to the raw table, for one run date or all of them."""
        warehouse = self._warehouse()
        run_date = self._options.run_date
        load_id = load_lake(warehouse, self._lake().prices, run_date and [run_date])
        _print_json_rows(get_load_history(warehouse, load_id))
        return True

    def refresh(self) -> bool:
        """Run the pipeline for one run date, from payload ingestion to the stock history."""
        try:
            return _report(
                self._refresher().refresh(self._options.run_date or self._now.date())
            )
        except IngestFailedError as error:
            logging.getLogger(__name__).error("%s", error)
            _report_ingest(error.ingest)
            return False

    def backfill(self) -> bool:
        """Backfill the weekdays in a date range."""
        return _report(
            self._refresher().backfill(self._options.first, self._options.last)
        )

    def rerun(self) -> bool:
        """Force a rerun of a range of run dates, applying corrections to the fact table."""
        return _report(self._refresher().rerun(self._options.first, self._options.last))

    def rebuild(self) -> bool:
        """Fully rebuild the fact and dimension tables, and snapshot if quality checks pass."""
        quarantine = self._options.quarantine
        return _report_quality_gate(
            models.full_refresh(self._warehouse(), self._now, quarantine=quarantine)
        )

    def reprocess(self) -> bool:
        """Replace the fact table with a full rebuild and store a drift report."""
        _print_json_rows(
            reprocess_fact(self._warehouse(), self._now).groupBy("difference").count()
        )
        return True

    def publish(self) -> bool:
        """Build the models and publish them as views and tables in a database."""
        warehouse = self._warehouse()
        database = self._options.database
        models.build_models(warehouse, database, self._now)
        _print_json_rows(views.get_layer_sizes(self._spark, database))
        return True

    def promote(self) -> bool:
        """Materialize the staging and curated layers."""
        models.promote_layers(self._warehouse())
        return True

    def classify(self) -> bool:
        """Snapshot stock extracts into history tables and rebuild the enriched dimension."""
        warehouse = self._warehouse()
        extracts = self._inputs().stock_extracts
        for history in (warehouse.classification_history, warehouse.name_history):
            snapshot_extracts(history, extracts)
        build_id = self._spark.sparkContext.applicationId
        models.rebuild_described_dimension(warehouse, extracts, self._now, build_id)
        return True

    def compact(self) -> bool:
        """Compact the small files left by daily runs in the lake and the raw and fact tables."""
        warehouse = self._warehouse()
        for table in (
            self._lake().prices,
            warehouse.raw,
            warehouse.loaded_files,
            warehouse.fact,
        ):
            compact(table)
        return True

    def superseded(self) -> bool:
        """Report superseded files and which of them are safe to expire."""
        root = Location.of(self._spark, self._options.root)
        for folder in (root, *root.children()):
            _print_json_rows(list_superseded_writes(self._spark, str(folder)))
        return True

    def freshness(self) -> bool:
        """Report the age of the latest raw row, and fail if it exceeds three days."""
        result = checkpoint_rows(
            check_raw_freshness(self._warehouse().raw_prices(), [self._now])
        )
        _print_json_rows(result)
        return result.first().status != "error"

    def follow(self) -> bool:
        """Run a streaming job that reads new files from the input landing folders."""
        writer = self._stream_writer(self._options.stream)
        seconds = self._options.every
        if seconds is None:
            process_available(writer)
        else:
            writer.trigger(
                processingTime=f"{seconds} seconds"
            ).start().awaitTermination()
        return True

    def query(self) -> bool:
        """Run a built-in query on the input tables."""
        result = named_queries()[self._options.name](self._spark, self._options.inputs)
        if self._options.output:
            result.write.parquet(self._options.output)
        else:
            result.show(truncate=False)
        return True

    def _stream_writer(self, name: str) -> DataStreamWriter:
        spark = self._spark
        root = f"{self._options.root}/{name}"
        landing = LandingInputs(spark, self._options.inputs)
        match name:
            case "ingest":
                return ingest_continuously(landing.price_payloads, self._lake())
            case "load":
                return load_continuously(self._lake().prices, self._warehouse())
            case "fact":
                return restate_continuously(
                    landing.raw_prices, Warehouse(spark, root).fact
                )
            case "board":
                return PriceBoard(spark, root).follow(landing.raw_prices)
            case "changes":
                return StockChangeFeed(spark, root).follow(landing.stock_extracts)
            case "health":
                landing = LandingInputs(
                    create_small_state_session(spark), landing.folder
                )
                return FetchHealth(spark, root).follow(landing.price_payloads)
            case "unanswered":
                monitor = UnansweredListings(spark, root)
                return monitor.follow(landing.index_payloads, landing.price_payloads)
            case "incidents":
                return Incidents(spark, root).follow(landing.run_logs)
        raise ValueError(f"there is no stream {name}")

    def _inputs(self) -> Inputs:
        return Inputs(self._spark, self._options.inputs)

    def _adoption(self) -> Table:
        return Table(self._spark, self._options.root, "adopted", _ADOPTION_SCHEMA)

    def _earlier(self) -> Inputs | None:
        adoption_row = self._adoption().read().first()
        return Inputs(self._spark, adoption_row.folder) if adoption_row else None

    def _lake(self) -> Lake:
        baseline = self._earlier()
        return Lake(
            self._spark, f"{self._options.root}/lake", baseline and baseline.ledger
        )

    def _warehouse(self) -> Warehouse:
        baseline = self._earlier()
        root = f"{self._options.root}/warehouse"
        return Warehouse(self._spark, root, baseline and baseline.path("raw_prices"))

    def _refresher(self) -> Refresher:
        return Refresher(
            self._inputs().payloads,
            self._lake(),
            self._warehouse(),
            self._options.index,
            self._options.quarantine,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "name": {
            "choices": named_queries(),
            "metavar": "NAME",
            "help": "one of those below",
        },
        "folder": {"help": "the folder to import from"},
        "stream": {"choices": STREAMS},
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep running at this interval",
        },
        "--inputs": {"required": True, "help": "folder of the input tables"},
        "--root": {
            "required": True,
            "help": "folder that holds the lake and the warehouse",
        },
        "--run-date": {**date_arg, "help": "the run's date"},
        "--first": {**date_arg, "required": True, "help": "the first run date"},
        "--last": {**date_arg, "required": True, "help": "the last run date"},
        "--index": {"help": "only the members of this index"},
        "--force": {"action": "store_true", "help": "also the symbols that are done"},
        "--dry-run": {"action": "store_true", "help": "count, but write nothing"},
        "--quarantine": {
            "action": "store_true",
            "help": "set rows that fail a check aside",
        },
        "--database": {"default": "closebook", "help": "the catalog database"},
        "--output": {
            "help": "new folder for the whole result; otherwise a few rows are shown"
        },
    }
    ingest_options = ("--inputs", "--root", "--index")
    commands = {
        Commands.adopt: ("--inputs", "--root"),
        Commands.import_responses: ("folder", "--inputs"),
        Commands.import_lake: ("folder", "--root", "--run-date"),
        Commands.ingest: (*ingest_options, "--run-date", "--force", "--dry-run"),
        Commands.load: ("--root", "--run-date"),
        Commands.refresh: (*ingest_options, "--run-date", "--quarantine"),
        Commands.backfill: (*ingest_options, "--first", "--last", "--quarantine"),
        Commands.rerun: (*ingest_options, "--first", "--last", "--quarantine"),
        Commands.rebuild: ("--root", "--quarantine"),
        Commands.reprocess: ("--root",),
        Commands.publish: ("--root", "--database"),
        Commands.promote: ("--root",),
        Commands.classify: ("--inputs", "--root"),
        Commands.compact: ("--root",),
        Commands.superseded: ("--root",),
        Commands.freshness: ("--root",),
        Commands.follow: ("stream", "--inputs", "--root", "--every"),
        Commands.query: ("name", "--inputs", "--output"),
    }
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    query_parser = subparsers.choices[Commands.query.__name__]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if options.command(Commands(build_session(), options)) else 1


def _report(report: Report) -> bool:
    succeeded = all([_report_ingest(report.ingest), _report_quality_gate(report.gate)])
    _print_json_rows(
        report.left_out()
        .groupBy("run_date")
        .count()
        .withColumnRenamed("count", "left_out")
    )
    return succeeded


def _report_ingest(run: IngestRun) -> bool:
    """Print the ingest summary and return whether the run succeeded.

    Some symbol failures are expected. The run fails if the index is empty or all symbols fail.
    """
    summary = checkpoint_rows(run.summary())
    _print_json_rows(summary)
    all_failed = "symbols_failed > 0 AND symbols_failed = symbols_total"
    return summary.filter(f"status = 'failed' OR ({all_failed})").isEmpty()


def _report_quality_gate(gate_result: Gate) -> bool:
    _print_json_rows(gate_result.results.filter("status = 'fail'"))
    return gate_result.passed


def _print_json_rows(df: DataFrame) -> None:
    for (line,) in df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)
