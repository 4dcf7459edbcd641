"""Index metrics computed from member prices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    pmod,
    product,
    sequence,
    xxhash64,
)

from closebook.analytics.vectors import (
    MIN_RETURNS,
    centre_returns,
    to_return_matrix,
    sort_by_symbol,
    build_return_series,
)
from closebook.operators.history import valid_at
from closebook.operators.joins import skew_join
from closebook.plans.prices import returns
from closebook.session import checkpoint_rows

BASE_LEVEL = 100

_PAIRS_SCHEMA = "symbol_a string, symbol_b string, common_days long, covariance double, correlation double"

# Centring that shrinks a sum of squares below this fraction indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def compute_equal_weight_levels(prices: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute each index's equal-weighted daily return and level using prior-day membership."""
    was_member = valid_at(date_sub("price_date", 1))
    member_returns = skew_join(returns(prices), membership, ["symbol"], also=was_member)
    cumulative_growth = product(1 + col("return_pct") / 100).over(
        Window.partitionBy("index_name").orderBy("price_date")
    )
    return (
        member_returns.groupBy("index_name", "price_date")
        .agg(count("*").alias("members_priced"), avg("return_pct").alias("return_pct"))
        .withColumn("index_level", BASE_LEVEL * cumulative_growth)
    )


def compute_peer_correlations(
    prices: DataFrame,
    members: DataFrame,
    min_days: int = MIN_RETURNS,
    block_size: int = 512,
) -> DataFrame:
    """Compute pairwise covariance and correlation over common days for stocks sharing an index.

    The output is each index's correlation matrix, so it is quadratic in index size. It is computed
    in tiles: members are hashed into blocks of about ``block_size``, and each task multiplies two
    blocks. This distributes a large index across many tasks and avoids a self-join on daily rows.
    Each pair is emitted only by the first index that contains it, so no shuffle is needed to
    deduplicate. For large indexes prefer ``find_similar_members``, which is linear in member count.
    """
    members = checkpoint_rows(members)
    index_sizes = members.groupBy("index_name").count().filter("count > 1")
    block_counts = index_sizes.select(
        "index_name", ceil(col("count") / block_size).alias("blocks")
    )
    members_with_block_count = skew_join(members, block_counts, ["index_name"])
    index_hashes = members.groupBy("symbol").agg(
        collect_list(xxhash64("index_name")).alias("lists")
    )
    series = build_return_series(prices, min_days).join(index_hashes, "symbol")
    tiled_series = (
        skew_join(members_with_block_count, series, ["symbol"])
        .withColumn(
            "lists",
            F.filter("lists", lambda index_hash: index_hash < xxhash64("index_name")),
        )
        .withColumn("block", pmod(xxhash64("symbol"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(sort_by_symbol(tile), min_days)

    return tiled_series.groupBy("index_name", "low", "high").applyInArrow(
        correlate, _PAIRS_SCHEMA
    )


def _correlate_tile(tile: pa.RecordBatch, min_days: int) -> pa.Table:
    """Correlate pairs with one stock in each block of a tile. Rows must be sorted by symbol."""
    matrix = to_return_matrix(tile)
    centred = centre_returns(matrix)
    observed = (~np.isnan(matrix)).astype(float)
    common_days = observed @ observed.T
    in_tile = tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()[None, :]
    prior_indexes, columns = np.unique(tile["lists"].flatten(), return_inverse=True)
    in_prior = np.zeros((len(tile), len(prior_indexes)), np.float32)
    in_prior[tile["lists"].value_parent_indices(), columns] = 1
    a, b = np.nonzero(
        np.triu(in_tile & (common_days >= min_days) & (in_prior @ in_prior.T == 0), k=1)
    )

    num_days = common_days[a, b]
    sums = centred @ observed.T
    sum_squares = centred**2 @ observed.T
    comoment = (centred @ centred.T)[a, b] - sums[a, b] * sums[b, a] / num_days
    sq_dev_a = sum_squares[a, b] - sums[a, b] ** 2 / num_days
    sq_dev_b = sum_squares[b, a] - sums[b, a] ** 2 / num_days
    tolerance = _CANCELLATION_TOLERANCE * sum_squares
    lost_precision = (sq_dev_a < tolerance[a, b]) | (sq_dev_b < tolerance[b, a])
    for pair in np.flatnonzero(lost_precision):
        pair_returns = matrix[[a[pair], b[pair]]]
        pair_returns = pair_returns[:, ~np.isnan(pair_returns).any(axis=0)]
        x, y = centre_returns(pair_returns - pair_returns[:, :1])
        comoment[pair], sq_dev_a[pair], sq_dev_b[pair] = x @ y, x @ x, y @ y

    scale = np.sqrt(sq_dev_a * sq_dev_b)
    return pa.table(
        {
            "symbol_a": tile["symbol"].take(a),
            "symbol_b": tile["symbol"].take(b),
            "common_days": num_days.astype(np.int64),
            "covariance": comoment / (num_days - 1),
            "correlation": pa.array(
                comoment / np.where(scale > 0, scale, 1), mask=scale == 0
            ),
        }
    )
