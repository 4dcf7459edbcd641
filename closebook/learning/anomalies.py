"""Anomaly scoring for prices that pass rule-based validation but look like feed errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)

from closebook.functions.measures import is_finite
from closebook.plans.prices import PRICE_KEY, symbol_window, with_returns

ANOMALY_THRESHOLD = 12.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_anomaly_scores(
    prices: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each price's largest absolute robust z-score and the signal that produced it.

    Signals are standardized by each stock's median and interquartile range, which are robust to
    outliers. The score is in standard deviations. A persistent move, such as a split, scores low
    because the day's other values move with it.
    """
    signals = _build_signals()
    with_signals = with_returns(prices).withColumns(
        {name: when(is_finite(signal), signal) for name, (signal, _) in signals.items()}
    )
    history_window = Window.partitionBy("symbol")
    with_quartiles = with_signals.withColumns(
        {
            f"usual_{name}": percentile(name, [0.25, 0.5, 0.75]).over(history_window)
            for name in signals
        }
    )

    def score_signal(name: str, min_scale: float) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[index] for index in range(3))
        scale = greatest((q3 - q1) / _NORMAL_IQR, lit(min_scale))
        score = coalesce(F.abs(col(name) - median) / scale, lit(0.0))
        return struct(score.alias("score"), when(score > 0, name).alias("signal"))

    top_signal = greatest(
        *(score_signal(name, min_scale) for name, (_, min_scale) in signals.items())
    )
    return (
        with_quartiles.withColumn("oddest", top_signal)
        .select(*PRICE_KEY, "close_price", "oddest.*")
        .withColumn("is_suspect", col("score") > threshold)
    )


def _build_signals() -> dict[str, tuple[Column, float]]:
    """Return each signal with a minimum scale to avoid false positives on low-volatility stocks."""
    ret = col("log_return")
    next_ret = lead("log_return").over(symbol_window())
    reversal = when(
        ret * next_ret < 0, signum(ret) * least(F.abs(ret), F.abs(next_ret))
    )
    implied_price = try_divide("traded_value", "volume")
    return {
        "reverted_jump": (reversal, 0.01),
        "close_off_average_price": (log(try_divide("close_price", "vwap")), 0.005),
        "close_off_turnover": (log(try_divide("close_price", implied_price)), 0.01),
        "odd_range": (log(try_divide("high_price", "low_price")), 0.01),
        "odd_volume": (asinh("volume"), 0.3),
    }
