"""Extract the dominant common factor of stock returns.

The stock-by-stock Gram matrix is too large to materialize, but it has the same leading eigenvalue
as the day-by-day Gram matrix, whose size depends only on the calendar. The latter's leading
eigenvector is the factor's daily time series, which gives each stock's loading in one more pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from closebook.analytics.vectors import build_non_constant_series, to_unit_vectors
from closebook.schemas import DOUBLE, LONG, STRING, schema
from closebook.session import checkpoint_rows
from closebook.sources.literals import create_empty_df

LOADINGS_SCHEMA = schema(
    symbol=STRING, observations=LONG, loading=DOUBLE, explained_share=DOUBLE
)

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


def compute_dominant_factor(prices: DataFrame, basis_size: int = 384) -> DataFrame:
    """Return per-stock loadings, signed to have a positive sum, and the explained variance ratio."""
    series = checkpoint_rows(build_non_constant_series(prices))
    days = series.select(explode("days")).distinct().collect()
    if not days:
        return create_empty_df(prices.sparkSession, LOADINGS_SCHEMA)
    calendar = np.sort([day for (day,) in days])
    eigenvalue, eigenvector = _compute_leading_eigenpair(
        series, calendar, min(basis_size, len(calendar))
    )
    explained_share = eigenvalue / series.count()

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "observations": batch["days"].value_lengths().cast(pa.int64()),
                    "loading": to_unit_vectors(batch, calendar)
                    @ eigenvector
                    / np.sqrt(eigenvalue),
                    "explained_share": np.full(batch.num_rows, explained_share),
                }
            )

    return series.mapInArrow(compute_loadings, LOADINGS_SCHEMA)


def _compute_leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, basis_size: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of the day-by-day Gram matrix by subspace iteration.

    A calendar of at most ``basis_size`` days converges in one pass. A longer one takes a few
    passes, and no matrix is ever larger than the number of days by ``basis_size``.
    """
    product = np.random.default_rng(0).normal(size=(len(calendar), basis_size))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product)[0]
        product, vector_sum = _multiply_gram_matrix(series, calendar, basis)
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(product @ coefficients[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, np.copysign(1, vector_sum @ eigenvector) * eigenvector
    raise ArithmeticError("no factor stands out from the next ones; try a larger basis")


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day-by-day Gram matrix times ``basis``, and the sum of all stock vectors."""
    shape = (len(calendar), basis.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            vectors = to_unit_vectors(batch, calendar)
            partial_sum += vectors.T @ np.column_stack(
                [vectors @ basis, np.ones(len(vectors))]
            )
        flat_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": flat_indices, "value": partial_sum.flat[flat_indices]}
        )

    sums = (
        series.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    matrix = np.zeros(shape)
    matrix.flat[flat_indices] = values
    return matrix[:, :-1], matrix[:, -1]
