"""Per-stock time series metrics. All functions expect validated prices."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from closebook.functions.measures import percent_change, price_range
from closebook.operators.windows import compute_trailing_extremes
from closebook.plans.prices import (
    PRICE_KEY,
    symbol_window,
    with_previous_close,
    with_returns,
)

TRADING_DAYS_PER_YEAR = 252

# Averages within this margin count as equal, so floating-point noise cannot trigger a crossover.
_CROSSOVER_MARGIN = 1e-6


def trailing_window(size: int) -> WindowSpec:
    """Return a window of a symbol's ``size`` rows ending at the current one, ignoring date gaps."""
    return symbol_window().rowsBetween(1 - size, 0)


def preceding_window(size: int) -> WindowSpec:
    """Return a window of a symbol's ``size`` rows before the current one."""
    return symbol_window().rowsBetween(-size, -1)


def running_price_count() -> Column:
    """Return the running row count per symbol, including the current row."""
    return row_number().over(symbol_window())


def build_weekly_and_monthly_bars(prices: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLC bars with trading totals and period-over-period returns."""
    period_starts = array(
        *(
            struct(
                lit(grain).alias("grain"),
                trunc("price_date", grain).alias("period_start"),
            )
            for grain in ("week", "month")
        )
    )
    by_period = Window.partitionBy("symbol", "grain").orderBy("period_start")
    prev_close = lag("close_price").over(by_period)
    return (
        prices.repartition("symbol")
        .select("*", inline(period_starts))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open_price", "price_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "price_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("traded_value").alias("traded_value"),
            count("*").cast("int").alias("trading_days"),
        )
        .withColumn("return_pct", percent_change(col("close_price"), prev_close))
    )


def flag_new_highs_and_lows(prices: DataFrame, days: int = 365) -> DataFrame:
    """Flag closes strictly above or below all of the symbol's closes in the preceding ``days``."""
    close = col("close_price")
    return compute_trailing_extremes(
        prices, "symbol", "price_date", "close_price", days
    ).select(
        *PRICE_KEY,
        close,
        col("count").cast("int").alias("window_days"),
        col("high").alias("prior_high"),
        col("low").alias("prior_low"),
        (close > col("high")).eqNullSafe(True).alias("is_new_high"),
        (close < col("low")).eqNullSafe(True).alias("is_new_low"),
    )


def compute_moving_averages(
    prices: DataFrame, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Compute fast and slow simple moving averages and flag their crossovers."""
    averages = {
        f"sma_{period}": when(
            running_price_count() >= period,
            avg("close_price").over(trailing_window(period)),
        )
        for period in (fast, slow)
    }
    is_above = col("is_above")
    was_above = lag("is_above").over(symbol_window())
    crossover = when(is_above & ~was_above, "up").when(was_above & ~is_above, "down")
    return (
        prices.withColumns(averages)
        .withColumn(
            "is_above", col(f"sma_{fast}") - col(f"sma_{slow}") > _CROSSOVER_MARGIN
        )
        .select(*PRICE_KEY, *averages, "is_above", crossover.alias("crossover"))
    )


def compute_realized_volatility(prices: DataFrame, period: int = 20) -> DataFrame:
    """Compute annualized volatility and mean intraday range per full ``period``-return window."""
    window = trailing_window(period)
    range_pct = (
        price_range(col("high_price"), col("low_price")) / col("close_price") * 100
    )
    metrics = {
        "volatility": stddev_samp("log_return").over(window)
        * math.sqrt(TRADING_DAYS_PER_YEAR),
        "mean_range_pct": avg(range_pct).over(window),
    }
    return (
        with_returns(prices)
        .withColumns({**metrics, "is_full": running_price_count() > period})
        .filter("is_full")
        .select(*PRICE_KEY, *metrics)
    )


def compute_trailing_changes(
    prices: DataFrame, horizons: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Compute the percent change from the latest close at least each horizon's calendar days ago.

    The as-of lookup uses a range frame ending that many days back, which avoids a self-join.
    """
    by_day = Window.partitionBy("symbol").orderBy("day_number")
    columns = []
    for days in horizons:
        as_of_window = by_day.rangeBetween(Window.unboundedPreceding, -days)
        change = percent_change(
            col("close_price"), last("close_price").over(as_of_window)
        )
        columns.append(
            last("price_date").over(as_of_window).alias(f"base_date_{days}d")
        )
        columns.append(change.alias(f"change_{days}d_pct"))
    return prices.withColumn("day_number", unix_date("price_date")).select(
        *PRICE_KEY, *columns
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    close = col("close_price")
    day = col("price_date")
    date_tiebreaker = -unix_date(day)
    running_window = symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    peak_close = col("peak.close_price")
    drawdown = struct(
        ((peak_close - close) / peak_close * 100).alias("depth"),
        date_tiebreaker,
        day,
        "peak",
    )
    has_drawdown = col("worst.depth") > 0
    has_recovered = (day > col("worst.price_date")) & (
        close >= col("worst.peak.close_price")
    )
    return (
        prices.withColumn(
            "peak", F.max(struct(close, date_tiebreaker, day)).over(running_window)
        )
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max("worst.depth").alias("max_drawdown_pct"),
            F.max(when(has_drawdown, col("worst.peak.price_date"))).alias("peak_date"),
            F.max(when(has_drawdown, col("worst.price_date"))).alias("trough_date"),
            F.min(when(has_drawdown & has_recovered, day)).alias("recovery_date"),
        )
    )


def find_volume_spikes(
    prices: DataFrame, period: int = 20, factor: float = 3.0
) -> DataFrame:
    """Find days with at least ``factor`` times the prior ``period`` traded days' median volume."""
    window = preceding_window(period)
    volumes = sort_array("volumes")
    median = (volumes[(period - 1) // 2].cast("double") + volumes[period // 2]) / 2
    return (
        prices.filter(col("volume") > 0)
        .withColumns(
            {
                "volumes": collect_list("volume").over(window),
                "usual_pct_delivery": avg("pct_delivery").over(window),
            }
        )
        .withColumn("median_volume", when(F.size("volumes") == period, median))
        .filter(col("volume") >= factor * col("median_volume"))
        .select(
            *PRICE_KEY,
            "volume",
            "median_volume",
            (col("volume") / col("median_volume")).alias("volume_ratio"),
            "pct_delivery",
            "usual_pct_delivery",
        )
    )


def adjust_for_splits(prices: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Back-adjust historical closes for stock splits.

    The feed's previous close is split-adjusted and ours is not, so their ratio on a split day is
    the split factor. Only ratios below ``threshold`` count, as smaller gaps are mostly data errors.
    """
    ratio = col("feed_prev_close") / col("prev_close_price")
    future_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = coalesce(
        product(when(col("is_split"), ratio)).over(future_window), lit(1.0)
    )
    return (
        with_previous_close(prices)
        .withColumn("is_split", ((ratio > 0) & (ratio < threshold)).eqNullSafe(True))
        .select(
            *PRICE_KEY, "close_price", "is_split", factor.alias("adjustment_factor")
        )
        .withColumn("adjusted_close", col("close_price") * col("adjustment_factor"))
    )
