"""Next-day forecasts from one pooled model, using lagged features of each stock.

Models are trained on the dates before ``split`` and applied to the rest. Features exclude the
predicted day to avoid look-ahead bias.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    least,
    lit,
    log,
)

from closebook.analytics.series import preceding_window, running_price_count
from closebook.functions.measures import price_range
from closebook.plans.prices import PRICE_KEY, symbol_window, returns
from closebook.session import checkpoint_rows

HISTORY_DAYS = 20
LARGE_MOVE = 0.03

# Cap past moves, since stock splits and feed errors have little predictive value.
_MOVE_CEILING = 0.1
_MOVE_FLOOR = 0.002
_RIDGE = 1e-4


def forecast_volume(prices: DataFrame, split: date) -> DataFrame:
    """Return log volume, its 20-day ``baseline``, and that baseline corrected by a linear model."""
    trailing_means = _trailing_means(col("log_volume"))
    baseline = trailing_means.pop("month")
    examples = _with_full_history(
        prices.filter(col("volume") > 0).withColumn("log_volume", log("volume")),
        log_volume=col("log_volume"),
        baseline=baseline,
        **trailing_means,
    )
    features = [col(name) - col("baseline") for name in trailing_means]
    training_set = _build_training_set(
        examples, split, features, col("log_volume") - col("baseline")
    )

    correction = lit(0.0)
    if not training_set.isEmpty():
        model = LinearRegression(solver="normal", regParam=_RIDGE).fit(training_set)
        correction = _linear_predictor(features, model.coefficients, model.intercept)
    return examples.filter(col("price_date") >= split).select(
        *PRICE_KEY,
        "log_volume",
        "baseline",
        (col("baseline") + correction).alias("predicted"),
    )


def forecast_large_moves(prices: DataFrame, split: date) -> DataFrame:
    """Flag large moves and predict their ``probability`` from past returns and daily ranges."""
    abs_return = F.abs("log_return")
    day_range = F.abs(price_range(col("high_price"), col("low_price"))) / col(
        "close_price"
    )
    trailing_means = {
        f"{name}_{period}": mean
        for name, value in {
            "move": abs_return,
            "range": coalesce(day_range, abs_return),
        }.items()
        for period, mean in _trailing_means(least(value, lit(_MOVE_CEILING))).items()
    }
    examples = _with_full_history(
        returns(prices), large_move=abs_return > LARGE_MOVE, **trailing_means
    )
    features = [log(col(name) + _MOVE_FLOOR) for name in trailing_means]
    training_set = _build_training_set(
        examples, split, features, col("large_move").cast("double")
    )

    total_count, positive_count = training_set.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    probability = lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        model = LogisticRegression(regParam=_RIDGE, maxIter=25, tol=1e-4).fit(
            training_set
        )
        probability = 1 / (
            1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
        )
    return examples.filter(col("price_date") >= split).select(
        *PRICE_KEY, "large_move", probability.alias("probability")
    )


def _trailing_means(value: Column) -> dict[str, Column]:
    """Return per-stock means of ``value`` over the preceding day, week, month and full history."""
    return {
        "day": lag(value).over(symbol_window()),
        "week": avg(value).over(preceding_window(5)),
        "month": avg(value).over(preceding_window(HISTORY_DAYS)),
        "ever": avg(value).over(
            symbol_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }


def _with_full_history(df: DataFrame, **columns: Column) -> DataFrame:
    with_features = df.withColumns(
        {**columns, "has_history": running_price_count() > HISTORY_DAYS}
    )
    return checkpoint_rows(
        with_features.filter("has_history").select(*PRICE_KEY, *columns)
    )


def _build_training_set(
    examples: DataFrame, split: date, features: Sequence[Column], label: Column
) -> DataFrame:
    return examples.filter(col("price_date") < split).select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(intercept))
