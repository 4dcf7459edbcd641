"""A GARCH(1,1) model per stock, with long-run variance fixed at the mean squared return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists

from closebook.analytics.vectors import build_return_series

MIN_RETURNS = 100

# Alpha and beta are multiples of 1 / _GRID_STEPS and sum to less than 1.
_GRID_STEPS = 100
_STOCKS_PER_CHUNK = 32
_MODEL_COLUMNS = ("base_variance", "alpha", "beta", "next_variance")


def fit_variance_models(prices: DataFrame) -> DataFrame:
    """Return maximum-likelihood parameters and next-day variance per stock with non-zero returns.

    ``alpha`` weights the last squared return and ``beta`` the last variance. Fitting is CPU-heavy
    relative to its input size, so the partition count is fixed rather than derived from data size.
    """
    num_partitions = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fit_udf = arrow_udf(
        _fit_batch, ", ".join(f"{name} double" for name in _MODEL_COLUMNS)
    )
    return (
        build_return_series(prices.repartition(num_partitions, "symbol"), MIN_RETURNS)
        .filter(exists("returns", lambda value: value != 0))
        .select("symbol", fit_udf("returns").alias("fit"))
        .select("symbol", "fit.*")
    )


def _fit_batch(histories: pa.Array) -> pa.Array:
    chunks = (
        histories[start : start + _STOCKS_PER_CHUNK]
        for start in range(0, len(histories), _STOCKS_PER_CHUNK)
    )
    return pa.StructArray.from_arrays(
        list(np.hstack(list(map(_fit_by_grid_search, chunks)))), _MODEL_COLUMNS
    )


def _fit_by_grid_search(histories: pa.Array) -> np.ndarray:
    """Fit by exhaustive grid search, because outliers give the likelihood several local maxima.

    In units of the base variance, the variance is 1 + alpha * shock, where shock is a running sum
    that depends only on beta. Each daily update is vectorized over all stocks and parameter pairs.
    Histories are right-aligned, and the padding before a stock's first return adds no shock and
    does not affect its fit.
    """
    lengths = histories.value_lengths().to_numpy()
    has_return = np.arange(lengths.max()) >= lengths.max() - lengths[:, None]
    squared_returns = np.zeros(has_return.shape)
    squared_returns[has_return] = histories.flatten().to_numpy() ** 2
    base_variance = squared_returns.sum(axis=1) / lengths
    squared_returns = np.where(has_return, squared_returns / base_variance[:, None], 1)

    steps = np.arange(_GRID_STEPS)
    beta_indices, alpha_indices = np.nonzero(steps[:, None] + steps < _GRID_STEPS)
    grid = steps / _GRID_STEPS
    pairs_per_beta = _GRID_STEPS - steps
    shocks = np.zeros((len(lengths), _GRID_STEPS))
    losses = np.zeros((len(lengths), len(alpha_indices)))
    for squared_return in squared_returns.T[:, :, None]:
        variance = np.repeat(shocks.astype(np.float32), pairs_per_beta, axis=1)
        variance = 1 + variance * grid[alpha_indices].astype(np.float32)
        losses += np.log(variance) + squared_return.astype(np.float32) / variance
        shocks = grid * shocks + (squared_return - 1)
    best_pairs = losses.argmin(axis=1)
    alpha = grid[alpha_indices[best_pairs]]
    last_shock = shocks[np.arange(len(best_pairs)), beta_indices[best_pairs]]
    return np.array(
        [
            base_variance,
            alpha,
            grid[beta_indices[best_pairs]],
            base_variance * (1 + alpha * last_shock),
        ]
    )
