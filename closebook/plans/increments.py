"""Incremental changes to the stored fact table, computed without a full rebuild.

The only history a new row needs is its symbol's previous close, which may be arbitrarily old.
An incremental load reduces the history to that one row per symbol before the shuffle. A restatement
reads only the months in which a symbol has an incoming row or a row adjacent to one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from closebook import schemas
from closebook.functions.keys import surrogate_key
from closebook.operators.dedup import latest_per_key
from closebook.operators.merge import filter_after_high_water_mark
from closebook.plans.prices import (
    PRICE_KEY,
    VERSION,
    to_fact_rows,
    symbol_window,
    get_equity_versions,
    with_previous_close,
)

PRICE_COLUMNS = (*PRICE_KEY, *schemas.MEASURES.names, *VERSION)
SYMBOL_MONTH = ["symbol", *schemas.MONTH.names]


def run_index_expr(run_dates: Sequence[date], run_date: Column) -> Column:
    """Return the zero-based index of ``run_date`` in ascending ``run_dates``, or 0 if absent."""
    position = array_position(lit(list(run_dates)).cast("array<date>"), run_date)
    return greatest(position - 1, lit(0)).cast("int")


def compute_high_water_marks(
    raw: DataFrame, initial_mark: date | None, step: Column, step_count: int
) -> list[date | None]:
    """Compute the high-water mark at the start of each of several consecutive runs.

    ``step`` is the zero-based index of the first run in which a raw row is visible.
    """
    marks = [initial_mark]
    if step_count > 1:
        new_versions = filter_after_high_water_mark(
            get_equity_versions(raw), "price_date", initial_mark
        )
        max_dates = dict(new_versions.groupBy(step).agg(F.max("price_date")).collect())
        for run_index in range(step_count - 1):
            marks.append(
                max(filter(None, (marks[-1], max_dates.get(run_index))), default=None)
            )
    return marks


def build_incremental_fact_rows(
    raw: DataFrame, marks: Sequence[date | None], step: Column
) -> DataFrame:
    """Build the fact rows appended by consecutive incremental runs in a single plan.

    Each run appends the prices dated after its high-water mark, as of that run, and never updates
    them. Late and corrected prices are not appended, but supply previous closes from the run that
    loads them onward. Ordered by run and date, a row's previous close therefore comes from the
    running maximum of date and version.
    """
    versions = get_equity_versions(raw).withColumn("step", step)
    high_water_mark = array(*(lit(value).cast("date") for value in marks))[col("step")]
    is_new = high_water_mark.isNull() | (col("price_date") > high_water_mark)

    new_prices = latest_per_key(
        filter_after_high_water_mark(versions, "price_date", marks[0]).filter(is_new),
        PRICE_KEY,
        VERSION,
    ).select(*PRICE_COLUMNS, "step", lit(True).alias("is_new"))
    latest_historical = latest_per_key(
        versions.filter(~is_new), ["symbol", "step"], ["price_date", *VERSION]
    ).select(*PRICE_KEY, *VERSION, "close_price", "step")

    window = (
        Window.partitionBy("symbol")
        .orderBy("step", "price_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_price = F.max(struct("price_date", *VERSION, "close_price")).over(window)
    return to_fact_rows(
        new_prices.unionByName(latest_historical, allowMissingColumns=True)
        .withColumn("prev_close_price", prev_price["close_price"])
        .filter("is_new")
    )


def get_affected_months(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the symbol-months with incoming rows, flagging those that need a neighbouring month.

    ``looks_back`` is true unless the month has a ``stored`` row before its first incoming row, and
    ``looks_ahead`` is true unless it has one after its last.
    """
    price_date = col("price_date")
    is_incoming = col("arrived")
    incoming_date = when(is_incoming, price_date)
    stored_date = when(~is_incoming, price_date)
    return (
        incoming.select(*SYMBOL_MONTH, price_date, lit(True).alias("arrived"))
        .union(stored.select(*SYMBOL_MONTH, price_date, lit(False)))
        .groupBy(*SYMBOL_MONTH)
        .agg(
            coalesce(F.min(stored_date) >= F.min(incoming_date), lit(True)).alias(
                "looks_back"
            ),
            coalesce(F.max(stored_date) <= F.max(incoming_date), lit(True)).alias(
                "looks_ahead"
            ),
            F.max(incoming_date).alias("last_arrival"),
        )
        .filter(isnotnull("last_arrival"))
    )


def with_neighbouring_months(
    affected_months: DataFrame, months_by_symbol: DataFrame
) -> DataFrame:
    """Return the affected months plus the symbol's nearest stored month on each flagged side."""
    current = struct(*schemas.MONTH.names)
    required_months = array(
        current,
        when(
            col("looks_back"),
            array_max(F.filter("months", lambda month: month < current)),
        ),
        when(
            col("looks_ahead"),
            array_min(F.filter("months", lambda month: month > current)),
        ),
    )
    joined = affected_months.join(months_by_symbol, "symbol", "left")
    return joined.select("symbol", inline(array_compact(required_months))).distinct()


def build_restated_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build the fact rows to upsert for ``incoming`` prices, each with its ``change_type``.

    ``incoming`` must have one version per symbol and date. ``stored`` must include the fact rows
    on, just before and just after those dates. A version replaces the stored one only if it is
    newer, in which case the next row's previous close is updated too.
    """
    candidates = incoming.select(
        *PRICE_COLUMNS, lit(False).alias("is_stored")
    ).unionByName(
        stored.select(*PRICE_COLUMNS, "prev_close_price", lit(True).alias("is_stored")),
        allowMissingColumns=True,
    )

    # A date has at most two candidates. Ties keep the stored row, so replays are idempotent.
    window = Window.partitionBy("symbol").orderBy("price_date", *VERSION, "is_stored")
    price_date = col("price_date")
    is_stored = col("is_stored")
    values = struct(*schemas.MEASURES.names, *schemas.LINEAGE.names, "prev_close_price")
    stored_values = when(is_stored, values).when(
        lag(price_date).over(window) == price_date, lag(values).over(window)
    )
    latest = candidates.withColumns(
        {
            "before": stored_values,
            "wins": ~lead(price_date).over(window).eqNullSafe(price_date),
        }
    ).filter("wins")

    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != values, "updated")
        .otherwise("unchanged")
    )
    changed = (
        with_previous_close(latest)
        .withColumn("follows_arrival", ~lag(is_stored).over(symbol_window()))
        .withColumn("change_type", change_type)
        .filter("NOT is_stored OR (follows_arrival AND change_type = 'updated')")
    )
    return to_fact_rows(changed, "change_type")


def fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff two fact tables by key: 'missing' from ``stored``, 'surplus' in it, or 'changed'.

    Values are compared exactly, with null equal to null and NaN equal to NaN.
    """
    value_cols = sorted(set(schemas.FACT.names) - set(PRICE_KEY))
    old, new = col("old"), col("new")
    changed_cols = concat_ws(
        ",", *(when(~old[c].eqNullSafe(new[c]), c) for c in value_cols)
    )
    unmatched_status = when(old.isNull(), "missing").when(new.isNull(), "surplus")

    # price_key is a third of a shuffled row, so keep it only if it differs from the expected key.
    price_key = col("price_key")
    unexpected_key = when(
        ~price_key.eqNullSafe(surrogate_key(*PRICE_KEY)), struct(price_key)
    )

    def pack_values(fact: DataFrame, alias: str) -> DataFrame:
        values = struct(*value_cols).alias(alias)
        return fact.withColumn("price_key", unexpected_key).select(*PRICE_KEY, values)

    return (
        pack_values(stored, "old")
        .join(pack_values(rebuilt, "new"), list(PRICE_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *PRICE_KEY,
            unmatched_status.otherwise("changed").alias("difference"),
            when(unmatched_status.isNull(), changed_cols).alias("changed_columns"),
            old["close_price"].alias("stored_close"),
            new["close_price"].alias("rebuilt_close"),
            old["daily_return_pct"].alias("stored_return_pct"),
            new["daily_return_pct"].alias("rebuilt_return_pct"),
        )
    )
