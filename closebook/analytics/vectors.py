"""Per-stock log returns as sparse vectors indexed by date."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, size, unix_date

from closebook.operators.windows import collect_sorted_arrays
from closebook.plans.prices import returns

MIN_RETURNS = 60


def build_return_series(prices: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Collect epoch ``days`` and log ``returns`` for each symbol with at least ``min_returns``."""
    daily_returns = returns(prices).select(
        "symbol",
        unix_date("price_date").alias("days"),
        col("log_return").alias("returns"),
    )
    return collect_sorted_arrays(daily_returns, "symbol", "days", "returns").filter(
        size("days") >= min_returns
    )


def build_non_constant_series(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build return series, excluding constant ones, which cannot be normalized after centring."""
    return build_return_series(prices, min_returns).filter(
        array_min("returns") < array_max("returns")
    )


def sort_by_symbol(series: pa.Table) -> pa.RecordBatch:
    """Combine a group's series into one batch, sorted by symbol for a deterministic row order."""
    return series.sort_by("symbol").combine_chunks().to_batches()[0]


def to_return_matrix(
    series: pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert a batch of series to a stocks-by-days matrix, with NaN for missing returns."""
    days = series["days"].flatten().to_numpy()
    if calendar is None:
        calendar = np.unique(days)
    row_indices = np.repeat(
        np.arange(series.num_rows), series["days"].value_lengths().to_numpy()
    )
    matrix = np.full((series.num_rows, len(calendar)), np.nan)
    matrix[row_indices, np.searchsorted(calendar, days)] = (
        series["returns"].flatten().to_numpy()
    )
    return matrix


def centre_returns(matrix: np.ndarray) -> np.ndarray:
    """Subtract each stock's mean return and fill missing values with zero."""
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def to_unit_vectors(
    series: pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Centre and L2-normalize returns so that dot products give cosine similarity."""
    vectors = centre_returns(to_return_matrix(series, calendar))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
