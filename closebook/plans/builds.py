"""Full build of the fact table in its storage layout, shuffling the prices only once.

Deduplication, previous-close lookup and writing a month's files can all run in the task that holds
a symbol-month. The only other input it needs is the last close of the symbol's preceding month,
which comes from an aggregate with one narrow row per symbol and month.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lag,
    lead,
    pmod,
    struct,
    when,
    xxhash64,
)

from closebook import schemas
from closebook.functions.dates import year_and_month
from closebook.operators.dedup import latest_per_key
from closebook.operators.joins import broadcast_if_small, broadcast_daily_table
from closebook.plans.increments import SYMBOL_MONTH
from closebook.plans.prices import (
    PRICE_KEY,
    to_fact_rows,
    get_equity_versions,
    get_version_columns,
)
from closebook.session import checkpoint_rows
from closebook.sources.literals import create_local_df

ROWS_PER_TASK = 250_000
SKEWED_MONTH_ROWS = 10_000

_MONTH_COLUMNS = schemas.MONTH.names
_SLOTS = schemas.schema(schemas.MONTH, slots=schemas.LONG, last_slot=schemas.LONG)


def build_daily_fact_by_month(
    raw: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
    skew_threshold: int = SKEWED_MONTH_ROWS,
) -> DataFrame:
    """Return the ``build_daily_fact`` rows in single-month partitions of about ``rows_per_task``.

    A symbol-month with more than ``skew_threshold`` versions is deduplicated first, so that no
    single task receives them all. ``raw`` is read several times, and the first read is eager.
    """
    order_by = [*get_version_columns(raw), "close_price"]
    versions = get_equity_versions(raw).withColumns(year_and_month("price_date"))
    symbol_months = checkpoint_rows(
        versions.groupBy(*SYMBOL_MONTH).agg(
            F.max(struct("price_date", *order_by))["close_price"].alias("last_close"),
            count("*").alias("rows"),
        )
    )
    is_skewed = col("rows") > skew_threshold
    num_partitions = ceil(
        F.sum(when(is_skewed, 31).otherwise(col("rows"))) / rows_per_task
    )
    aggregates = num_partitions.alias("slots"), count_if(is_skewed).alias("crowded")
    month_stats = symbol_months.groupBy(*_MONTH_COLUMNS).agg(*aggregates).collect()

    if skewed_count := sum(row.crowded for row in month_stats):
        skewed_keys = broadcast_if_small(
            symbol_months.filter(is_skewed).select(*SYMBOL_MONTH), skewed_count
        )
        deduplicated = latest_per_key(
            versions.join(skewed_keys, SYMBOL_MONTH, "left_semi"), PRICE_KEY, order_by
        )
        versions = versions.join(skewed_keys, SYMBOL_MONTH, "left_anti").unionByName(
            deduplicated
        )

    # A seed row has a null date, so it sorts first and supplies the month's first previous close.
    prev_month_close = lag("last_close").over(
        Window.partitionBy("symbol").orderBy(*_MONTH_COLUMNS)
    )
    seed_rows = symbol_months.select(
        *SYMBOL_MONTH, prev_month_close.alias("close_price")
    )
    end_offsets = list(accumulate(row.slots for row in month_stats))
    partition_ranges = (
        (*row[:-1], end - 1) for row, end in zip(month_stats, end_offsets, strict=True)
    )
    partition_id = col("last_slot") - pmod(xxhash64("symbol"), "slots")
    repartitioned = (
        versions.unionByName(seed_rows, allowMissingColumns=True)
        .join(
            broadcast_daily_table(
                create_local_df(raw.sparkSession, _SLOTS, partition_ranges)
            ),
            _MONTH_COLUMNS,
        )
        .withColumn("slot", partition_id.cast("int"))
        .repartitionById(max(end_offsets, default=1), "slot")
    )

    window = Window.partitionBy("symbol", "slot").orderBy("price_date", *order_by)
    price_date = col("price_date")
    return to_fact_rows(
        repartitioned.withColumn(
            "wins", ~lead(price_date).over(window).eqNullSafe(price_date)
        )
        .filter("wins")
        .withColumn("prev_close_price", lag("close_price").over(window))
        .filter(price_date.isNotNull())
    )
