"""Data quality checks and audits over a folder of input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.ingest.indexes import extract_member_quotes
from closebook.plans.prices import (
    get_current_prices,
    get_equity_versions,
    stage_price_versions,
)
from closebook.quality import audits, drift, logs, overlap, reconciliation, suite
from closebook.session import create_scratch_dir
from closebook.sources.inputs import Inputs

CHECK_TIMES = (
    datetime(2024, 3, 30, 12, tzinfo=UTC),
    datetime(2024, 4, 1, 12, tzinfo=UTC),
    datetime(2024, 4, 3, 12, tzinfo=UTC),
)


def check_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid raw and staged rows, once per failed check."""
    return suite.get_failure_details(Inputs(spark, folder).raw_prices)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and staged rows with a null in a required column."""
    return check_failing_rows(spark, folder).filter(col("check_name") == "not_null")


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows with a blank symbol."""
    return check_failing_rows(spark, folder).filter(col("check_name") == "not_empty")


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows whose close price is outside the valid range."""
    return check_failing_rows(spark, folder).filter(col("check_name") == "between")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (symbol, date) keys in the staged prices."""
    return suite.find_duplicate_prices(Inputs(spark, folder).raw_prices)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged series codes outside the accepted set."""
    return suite.find_unknown_series(Inputs(spark, folder).raw_prices)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return symbols that appear in a child table but are missing from its parent table."""
    inputs = Inputs(spark, folder)
    return suite.find_broken_relationships(
        inputs.raw_prices, inputs.stock_extracts, inputs.ledger
    )


def check_freshness(
    spark: SparkSession, folder: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the raw table's freshness as of each of ``check_times``."""
    return suite.check_raw_freshness(Inputs(spark, folder).raw_prices, check_times)


def check_bar_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return price bars with inconsistent OHLC or volume values."""
    return audits.find_inconsistent_bars(
        get_current_prices(Inputs(spark, folder).raw_prices)
    )


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each close price with its validity interval."""
    return audits.build_close_revisions(
        get_equity_versions(Inputs(spark, folder).raw_prices)
    )


def late_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving prices that daily incremental runs never pick up."""
    return audits.find_late_prices(
        get_equity_versions(Inputs(spark, folder).raw_prices)
    )


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's gaps against the trading calendar, including ongoing gaps."""
    return audits.find_trading_gaps(
        stage_price_versions(Inputs(spark, folder).raw_prices)
    )


def reconcile_prev_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices where the feed's previous close differs from the derived one."""
    return reconciliation.find_previous_close_mismatches(
        get_current_prices(Inputs(spark, folder).raw_prices)
    )


def reconcile_index_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the quotes in each index payload against the fact table's close prices."""
    inputs = Inputs(spark, folder)
    return reconciliation.compute_quote_agreement(
        extract_member_quotes(inputs.index_payloads),
        get_current_prices(inputs.raw_prices),
    )


def reconcile_ledger_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return batches for which the ledger and the raw table disagree."""
    inputs = Inputs(spark, folder)
    return reconciliation.find_ledger_load_mismatches(inputs.ledger, inputs.raw_prices)


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each record key's coverage and blank count per run date, flagging unknown keys."""
    return drift.profile_payload_keys(Inputs(spark, folder).price_payloads)


def run_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per run in the fetcher's log, flagging unfinished runs."""
    return logs.build_run_reports(Inputs(spark, folder).run_logs)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbols and price keys from sketches, per run date and cumulatively."""
    table = overlap.get_sketch_table(spark, create_scratch_dir(spark))
    overlap.store_sketches(table, Inputs(spark, folder).raw_prices)
    return overlap.estimate_cumulative_distinct(table.read())
