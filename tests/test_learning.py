"""Tests for fitted models, using brute-force references or accuracy on held-out data."""

from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from closebook.analytics.indexes import compute_peer_correlations
from closebook.functions.dates import weekdays_between
from closebook.ingest.indexes import get_current_members
from closebook.learning import queries
from closebook.learning.anomalies import compute_anomaly_scores
from closebook.learning.factors import compute_dominant_factor
from closebook.learning.forecasts import forecast_large_moves, forecast_volume
from closebook.learning.neighbours import find_nearest_series
from closebook.learning.profiles import suggest_sectors
from closebook.plans.prices import sound_prices
from closebook.plans.stocks import deduplicate_extracts, get_latest_extract
from closebook.session import checkpoint_rows
from closebook.sources.inputs import Inputs
from tests.building import make_price, make_raw_df, write_inputs
from tests.comparing import assert_results_equal, run_sql_spec, to_sorted_tuples
from tests.shuffles import collect_executed_plan_nodes

ML_QUERIES = [
    queries.approx_similar_stocks,
    queries.large_move_probability,
    queries.market_factor_loadings,
    queries.price_anomaly_scores,
    queries.sector_inference,
    queries.stock_clusters,
    queries.volatility_model_fit,
    queries.volume_forecast,
]
TRADING_DAYS = weekdays_between(date(2023, 8, 1), date(2024, 1, 31))


@pytest.fixture(params=["large_market", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@cache
def log_returns(folder: str) -> pd.DataFrame:
    """Return a symbol-by-date matrix of log returns, with NaN for missing values."""
    prices = run_sql_spec("sound_prices", folder).to_pandas()
    return prices.pivot(index="symbol", columns="price_date", values="log_return")


def compute_similarity_matrix(returns: pd.DataFrame) -> pd.DataFrame:
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    vectors = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    return vectors @ vectors.T


def assert_neighbor_quality(
    neighbors: pd.DataFrame, similarities: pd.DataFrame
) -> None:
    neighbors = neighbors.sort_values(
        ["symbol", "similarity", "peer"], ascending=[True, False, True]
    )
    assert list(neighbors.symbol) == list(similarities.index.repeat(5))
    assert list(neighbors.place) == [1, 2, 3, 4, 5] * len(similarities)
    assert not neighbors.duplicated(["symbol", "peer"]).any()
    peer_scores = similarities.to_numpy(copy=True)
    np.fill_diagonal(peer_scores, -np.inf)
    row_idx, col_idx = (
        similarities.index.get_indexer(neighbors[name]) for name in ("symbol", "peer")
    )
    assert np.allclose(
        neighbors.similarity, peer_scores[row_idx, col_idx], rtol=0, atol=1e-12
    )
    assert (
        np.mean(neighbors.similarity >= np.sort(peer_scores)[row_idx, -5] - 0.05) >= 0.9
    )


@pytest.mark.parametrize("model", ML_QUERIES)
def test_model_handles_empty_and_single_stock_inputs(spark, empty, tmp_path, model):
    assert model(spark, empty).collect() == []
    metrics = {"volume": 10, "turnover": 100.0, "pct_delivery": 50.0}
    single_stock_rows = [
        make_price("A", day, 10.0 + day.day % 3, **metrics) for day in TRADING_DAYS
    ]
    result = model(
        spark, write_inputs(tmp_path, raw_prices=single_stock_rows)
    ).toPandas()
    assert result.empty == (model is queries.approx_similar_stocks)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize("basis_size", [384, 20])
def test_factor_loadings_match_leading_eigenvector(spark, folder, basis_size):
    similarities = compute_similarity_matrix(log_returns(folder))
    eigenvalues, eigenvectors = np.linalg.eigh(similarities)
    prices_df = sound_prices(Inputs(spark, folder).raw_prices)
    actual = (
        compute_dominant_factor(prices_df, basis_size).toPandas().sort_values("symbol")
    )
    assert list(actual.symbol) == list(similarities.index)
    assert list(actual.observations) == list(
        log_returns(folder).count(axis=1)[similarities.index]
    )
    assert np.allclose(
        actual.loading,
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
        atol=1e-9,
    )
    assert np.allclose(actual.explained_share, eigenvalues[-1] / len(similarities))


def test_similar_stocks_approximate_exact_neighbors(spark, folder):
    neighbors = queries.approx_similar_stocks(spark, folder).toPandas()
    assert_neighbor_quality(neighbors, compute_similarity_matrix(log_returns(folder)))


def test_top_peers_approximate_exact_neighbors_per_index(spark, large_market):
    peers = queries.index_top_peers(spark, large_market).toPandas()
    similarities = compute_similarity_matrix(log_returns(large_market))
    members = get_current_members(Inputs(spark, large_market).index_payloads).toPandas()
    for name, index_members in members.groupby("index_name"):
        symbols, index_peers = (
            similarities.index.intersection(index_members.symbol),
            peers[peers.index_name == name],
        )
        if len(symbols) > 5:
            assert_neighbor_quality(index_peers, similarities.loc[symbols, symbols])
        else:
            pairs = [
                (symbol, peer)
                for symbol in symbols
                for peer in symbols
                if symbol != peer
            ]
            assert (
                sorted(zip(index_peers.symbol, index_peers.peer, strict=True)) == pairs
            )


@pytest.mark.parametrize(
    "spread", [0, 1e-14, 0.2], ids=["copies", "all but copies", "near copies"]
)
def test_neighbor_search_handles_many_near_duplicate_series(spark, spread):
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(8, 120))
    returns = rng.normal(size=(3000, 120)) + sector_returns[rng.integers(8, size=3000)]
    returns[::3] = returns[0] + spread * returns[::3]
    symbols = [f"S{i:04}" for i in range(3000)]
    series_df = spark.createDataFrame(
        pd.DataFrame(
            {
                "symbol": symbols,
                "days": [list(range(120))] * 3000,
                "returns": returns.tolist(),
            }
        ),
        "symbol string, days array<int>, returns array<double>",
    )
    neighbors_df = find_nearest_series(checkpoint_rows(series_df), count=5)
    assert_neighbor_quality(
        neighbors_df.toPandas(),
        compute_similarity_matrix(pd.DataFrame(returns, symbols)),
    )


def test_neighbor_search_avoids_broadcasts_and_inflated_size_estimates(spark):
    returns = np.random.default_rng(0).normal(size=(300, 60)).tolist()
    rows = [
        (f"S{i}", list(range(60)), stock_returns)
        for i, stock_returns in enumerate(returns)
    ]
    series_df = spark.createDataFrame(
        rows, "symbol string, days array<int>, returns array<double>"
    )
    neighbors_df = find_nearest_series(checkpoint_rows(series_df), count=5)
    assert "BroadcastExchange" not in {
        node.nodeName() for node in collect_executed_plan_nodes(neighbors_df)
    }
    assert (
        neighbors_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 2**128
    )


def test_neighbor_search_stays_accurate_with_50k_stocks(spark, record_property):
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(8, 120))
    returns = (
        rng.normal(size=(50_000, 120)) + sector_returns[rng.integers(8, size=50_000)]
    )
    symbols = pd.Index([f"S{i:05}" for i in range(50_000)])
    series_df = spark.createDataFrame(
        pd.DataFrame(
            {
                "symbol": symbols,
                "days": [list(range(120))] * 50_000,
                "returns": returns.tolist(),
            }
        ),
        "symbol string, days array<int>, returns array<double>",
    )
    neighbors = (
        find_nearest_series(checkpoint_rows(series_df), count=5)
        .toPandas()
        .sort_values("symbol")
    )
    assert list(neighbors.symbol) == list(symbols.repeat(5))

    vectors = returns - returns.mean(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sample_idx = np.arange(0, 50_000, 25)
    similarities = vectors[sample_idx] @ vectors.T
    similarities[np.arange(len(sample_idx)), sample_idx] = -np.inf
    peer_idx = symbols.get_indexer(neighbors.peer).reshape(-1, 5)[sample_idx]
    similarity_gap = np.partition(similarities, -5)[:, [-5]] - np.take_along_axis(
        similarities, peer_idx, 1
    )
    record_property("recall", np.mean(similarity_gap <= 0))
    record_property("near_the_best", np.mean(similarity_gap <= 0.05))
    assert np.mean(similarity_gap <= 0.05) >= 0.9


def test_peer_correlations_are_independent_of_block_size(spark, awkward):
    inputs = Inputs(spark, awkward)
    members_df = get_current_members(inputs.index_payloads)
    actual_df = compute_peer_correlations(
        sound_prices(inputs.raw_prices), members_df, block_size=3
    )
    assert_results_equal(actual_df, run_sql_spec("index_peer_correlations", awkward))


@pytest.mark.parametrize(
    ("model", "statement", "output"),
    [
        (queries.volume_forecast, "volume_examples", "predicted"),
        (queries.large_move_probability, "large_move_examples", "probability"),
        (queries.stock_clusters, "trading_traits", "cluster_id"),
        (queries.sector_inference, "sector_examples", "predicted_sector"),
    ],
)
def test_model_returns_one_prediction_per_example(
    spark, folder, model, statement, output
):
    predictions = model(spark, folder).toArrow()
    assert_results_equal(
        predictions.drop_columns(output), run_sql_spec(statement, folder)
    )
    assert predictions[output].to_pandas().notna().all()


def test_volume_forecast_beats_baseline(spark, market):
    predictions = queries.volume_forecast(spark, market).toPandas()
    mse = (
        predictions[["predicted", "baseline"]]
        .sub(predictions.log_volume, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted <= 0.95 * mse.baseline


def test_volume_forecast_falls_back_to_baseline_without_training_data(spark, awkward):
    forecast_df = forecast_volume(
        sound_prices(Inputs(spark, awkward).raw_prices), date(2000, 1, 1)
    )
    assert to_sorted_tuples(
        forecast_df.selectExpr("bool_and(predicted = baseline)")
    ) == [(True,)]


def test_large_move_model_beats_chance_on_auc_and_brier_score(spark, market):
    scored = queries.large_move_probability(spark, market).toPandas()
    positives = scored.large_move.sum()
    ranks = scored.probability.rank()
    assert (ranks[scored.large_move].mean() - (positives + 1) / 2) / (
        len(scored) - positives
    ) >= 0.62
    assert (
        (scored.probability - scored.large_move) ** 2
    ).mean() < scored.large_move.var(ddof=0)
    assert scored.probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("forecast", "output"),
    [(forecast_volume, "predicted"), (forecast_large_moves, "probability")],
)
def test_forecast_has_no_lookahead_bias(spark, awkward, forecast, output):
    prices_df = sound_prices(Inputs(spark, awkward).raw_prices)
    cutoff_date = date(2024, 2, 1)
    factor = when(col("price_date") >= cutoff_date, 7).otherwise(1)
    perturbed_df = prices_df.withColumns(
        {name: col(name) * factor for name in ("close_price", "volume")}
    )
    expected_df, actual_df = (
        forecast(df, queries.FIRST_TEST_DATE)
        .where(col("price_date") <= cutoff_date)
        .select("symbol", "price_date", output)
        for df in (prices_df, perturbed_df)
    )
    assert_results_equal(actual_df, expected_df)


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, market):
    stocks = queries.stock_clusters(spark, market).toPandas().set_index("symbol")
    cluster_ids = stocks.pop("cluster_id").to_numpy()
    points = ((stocks - stocks.mean()) / stocks.std()).to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(200):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        costs.append(compute_squared_distances(labels).min(axis=1).sum())
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert compute_squared_distances(cluster_ids)[
        np.arange(len(points)), cluster_ids
    ].sum() <= 1.25 * min(costs)


def test_predicts_held_out_sectors_without_label_leakage(spark, large_market):
    predictions_df = queries.sector_inference(spark, large_market)
    held_out = predictions_df.where("data_split = 'test'").toPandas()
    assert (held_out.predicted_sector == held_out.known_sector).mean() >= 0.7

    inputs = Inputs(spark, large_market)
    is_held_out = col("symbol").isin(list(held_out.symbol))
    masked_sector = when(is_held_out, "Hidden").otherwise(col("sector"))
    sectors_df = deduplicate_extracts(
        get_latest_extract(inputs.stock_extracts)
    ).withColumn("sector", masked_sector)
    masked_predictions_df = suggest_sectors(sound_prices(inputs.raw_prices), sectors_df)
    assert_results_equal(
        masked_predictions_df.drop("known_sector"), predictions_df.drop("known_sector")
    )


def test_sector_inference_prefers_common_label_over_rare_variant(spark):
    rng = np.random.default_rng(2)
    stock_ids = np.arange(1500)
    sector_returns = rng.normal(0, 0.01, (3, len(TRADING_DAYS)))[stock_ids % 3]
    closes = np.exp(
        (sector_returns + rng.normal(0, 0.015, sector_returns.shape)).cumsum(axis=1)
    )
    symbols = stock_ids.astype(str)
    prices = pd.DataFrame(
        closes,
        pd.Index(symbols, name="symbol"),
        pd.Index(TRADING_DAYS, name="price_date"),
    )
    labels = pd.Series(np.array(["Banks", "Energy", "Metals"])[stock_ids % 3])
    sectors = pd.DataFrame(
        {"symbol": symbols, "sector": labels.mask(stock_ids < 120, labels.str.upper())}
    )
    predictions = suggest_sectors(
        spark.createDataFrame(prices.stack().reset_index(name="close_price")),
        spark.createDataFrame(sectors),
    ).toPandas()
    canonical_labels = labels.to_numpy()[predictions.symbol.astype(int)]
    assert np.mean(predictions.predicted_sector == canonical_labels) > 0.95


@pytest.mark.parametrize("inputs", ["market", "awkward"])
def test_garch_fit_matches_grid_search_optimum(request, spark, inputs):
    def evaluate_garch(returns, alpha, beta):
        variance = base_variance = np.mean(returns**2)
        loss = 0
        for value in returns:
            loss = loss + np.log(variance) + value**2 / variance
            variance = (
                alpha * value**2 + beta * variance + (1 - alpha - beta) * base_variance
            )
        return loss, variance

    folder = request.getfixturevalue(inputs)
    histories = log_returns(folder)
    histories = histories[
        (histories.count(axis=1) >= 100) & (histories.abs().max(axis=1) > 0)
    ]
    grid = (
        np.array([(alpha, beta) for alpha in range(100) for beta in range(100 - alpha)])
        / 100
    )
    fits = queries.volatility_model_fit(spark, folder).collect()
    assert sorted(fit.symbol for fit in fits) == list(histories.index)
    for fit in fits:
        returns = histories.loc[fit.symbol].dropna().to_numpy()
        loss, variance = evaluate_garch(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0
        assert fit.alpha + fit.beta <= 0.99
        assert loss <= evaluate_garch(returns, *grid.T)[0].min() + 0.01
        assert (fit.base_variance, fit.next_variance) == pytest.approx(
            (np.mean(returns**2), variance)
        )


def test_flags_decimal_point_errors_but_not_stock_splits(spark):
    rng = np.random.default_rng(1)
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, len(TRADING_DAYS))))
    closes[60:] /= 5
    rows = [
        make_price(
            "A",
            day,
            close,
            vwap=close * rng.normal(1, 0.004),
            volume=int(rng.lognormal(9, 0.4)),
        )
        for day, close in zip(TRADING_DAYS, closes, strict=True)
    ]
    rows[20].update(close_px=closes[20] * 10, vwap=None)
    rows[-1].update(close_px=closes[-1] / 10)
    flagged_df = compute_anomaly_scores(sound_prices(make_raw_df(spark, rows))).where(
        "is_suspect"
    )
    assert to_sorted_tuples(flagged_df, "price_date", "signal") == [
        (TRADING_DAYS[20], "reverted_jump"),
        (TRADING_DAYS[-1], "close_off_average_price"),
    ]


def test_flags_outlier_closes_without_last_traded_price(spark, large_market):
    prices_df = sound_prices(Inputs(spark, large_market).raw_prices)
    outliers = to_sorted_tuples(
        prices_df.where("close_price > 5 * ltp"), "symbol", "price_date"
    )
    flagged = to_sorted_tuples(
        compute_anomaly_scores(prices_df.drop("ltp")).where("is_suspect"),
        "symbol",
        "price_date",
    )
    assert set() < set(outliers) <= set(flagged)
    assert len(flagged) < prices_df.count() / 500
